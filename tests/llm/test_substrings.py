"""Test substring deduplication against a reference implementation that indexes every window in a dict."""

import hashlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scorebox.llm import queries, substrings, suffix_tree
from scorebox.llm.substrings import remove_duplicate_substrings
from tests.compare import rows_of
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)


def expected_deduplicated_words(
    rows: list[tuple], window: int
) -> dict[int, tuple[int, list[str]]]:
    """Return each document's original word count and the words remaining after deduplication."""
    first_seen, expected = {}, {}
    for doc_id, text in sorted(rows):
        words, duplicate_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                duplicate_indices.update(range(start, start + window))
        expected[doc_id] = len(words), [
            word for index, word in enumerate(words) if index not in duplicate_indices
        ]
    return expected


def patchwork() -> list[tuple]:
    """Generate documents with shared excerpts, a common prefix (a third of the texts), or a two-word vocabulary."""
    rng = Random(9)
    passages = [generate_text(rng, 60).split() for _ in range(5)]
    common_prefix = generate_text(rng, 12)

    def generate_fragment() -> str:
        start = rng.randrange(50)
        excerpt = " ".join(rng.choice(passages)[start : start + rng.randint(5, 40)])
        return rng.choice(
            [excerpt, excerpt.upper(), generate_text(rng, rng.randint(1, 30))]
        )

    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            generate_fragment() for _ in range(rng.randint(1, 6))
        )
        for _ in range(150)
    ]
    texts += [f"{common_prefix} {generate_text(rng, 3)}" for _ in range(80)]
    texts += [" ".join(rng.choices("ab", k=90)) for _ in range(12)] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.fixture(params=["sample", "patchwork", "empty"])
def folder(request, sample_folder, tmp_path) -> str:
    rows = patchwork() if request.param == "patchwork" else []
    return (
        sample_folder
        if request.param == "sample"
        else corpus.write_corpus(tmp_path, documents=rows)
    )


def test_deduplicated_text_hashes_match_reference(spark, folder):
    assert rows_of(queries.substring_dedup(spark, folder)) == [
        (
            doc_id,
            word_count,
            word_count - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, (word_count, remaining_words) in expected_deduplicated_words(
            corpus.read_rows(folder, "documents"), 13
        ).items()
    ]


@pytest.mark.parametrize(
    "window, group_size, fan_out",
    [(13, 2000, 4), (1, 5000, 99), (3, 5000, 99), (20, 5000, 99)],
)
def test_deduplication_across_windows_group_sizes_and_fan_outs(
    uncoalesced, window, group_size, fan_out
):
    deduplicated_rows = remove_duplicate_substrings(
        make_documents_df(uncoalesced, patchwork()).repartition(5),
        window,
        group_size,
        fan_out,
    ).collect()
    assert {
        row.doc_id: (row.n_words, split_words(row.text)) for row in deduplicated_rows
    } == expected_deduplicated_words(patchwork(), window)
    for row in deduplicated_rows:
        assert row.n_removed == sum(span.end - span.start for span in row.removed)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed, row.removed[1:])
        )


def test_group_sizes_are_bounded_with_skewed_prefixes(spark):
    rng = Random(2)
    common_prefix = generate_text(rng, 12)
    texts = [f"{common_prefix} {number}" for number in range(3_000)] + [
        generate_text(rng, 40) for _ in range(200)
    ]
    boundaries = substrings._compute_group_boundaries(
        make_documents_df(spark, list(enumerate(texts))), window=13, group_size=200
    )
    paths = suffix_tree.extract_suffixes(np.arange(len(texts)), pa.array(texts), 13)[
        "path"
    ]
    assert np.bincount(np.searchsorted(boundaries, paths, "right")).max() <= 400


def test_task_emits_one_leaf_per_distinct_window():
    suffixes = suffix_tree.extract_suffixes(
        np.arange(500, 0, -1), pa.array(["a b c a b c"] * 500), 3
    )
    leaves, duplicate_marks = suffix_tree.settle_repeats(suffixes, 3)
    assert (
        sorted(leaves[["doc_id", "word"]].tolist()) == [(1, 0), (1, 1), (1, 2)]
        and len(duplicate_marks) == 1_997
    )
    assert np.array_equal(
        suffix_tree.unpack(suffix_tree.pack(leaves), suffix_tree.SUFFIX_DTYPE), leaves
    )


def test_handles_whitespace_nulls_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "x y"),
        (1, "a b\tc a b c"),
        (1, "a b\tc a b c"),
        (2, " x\n\na  b c y a b"),
        (2, " "),
        (3, None),
    ]
    deduplicated_df = remove_duplicate_substrings(
        corpus.with_conflicting_columns(make_documents_df(spark, rows)), window=2
    )
    assert rows_of(deduplicated_df, "doc_id", "text", "n_removed") == [
        (1, "a b\tc a b c", 0),
        (2, " x\n\ny ", 5),
        (3, None, 0),
    ]
    assert corpus.preserves_input_columns(
        deduplicated_df, "n_words", "n_removed", "removed"
    )

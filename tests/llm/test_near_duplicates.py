"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scorebox.llm import near_duplicates, queries
from scorebox.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from scorebox.llm.set_similarity import cluster_similar_sets
from tests.compare import rows_of
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_component_roots(
    sets: dict[int, set], min_percent: int
) -> dict[int, int]:
    components = {key: {key} for key in sets}
    for (left_key, left), (right_key, right) in combinations(sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= min_percent * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= min_percent * (
                len(left) + len(right) - intersection_size
            ):
                merged = components[left_key] | components[right_key]
                components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def expected_groups(rows: list[tuple], min_percent: int) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    return sorted(
        (key, len(sets[key]), root, key == root)
        for key, root in brute_force_component_roots(sets, min_percent).items()
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build variants at various edit distances (some re-edited), a chain of edits, and texts sharing a passage."""
    rng = Random(5)
    original = generate_text(rng, 150)
    chain = [generate_text(rng, 120)]
    passage = generate_text(rng, 80)
    variants = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 3, 4, 6]))
        for _ in range(150)
    ]
    variants += [apply_random_edits(rng, text, 1) for text in variants[::3]]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    overlapping = [
        f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(80)
    ]
    texts = [
        *variants,
        *chain,
        *overlapping,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Éà",
        "éà",
        "a b c d",
        "A  b\nc d",
        "a b c d e",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    groups_df = queries.near_duplicates(spark, sample_folder)
    assert (
        groups_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert rows_of(groups_df) == expected_groups(
        corpus.read_rows(sample_folder, "documents"), 85
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(80), SimilarityConfig(85, block_shingles=1_500)],
    ids=["whole", "blocks"],
)
def test_clusters_chains_and_edge_cases_match_brute_force(uncoalesced, similarity):
    groups_df = group_near_duplicates(
        make_documents_df(uncoalesced, make_near_duplicate_corpus()), similarity
    )
    assert rows_of(groups_df) == expected_groups(
        make_near_duplicate_corpus(), similarity.min_percent
    )


def test_large_cluster_is_split_into_blocks_without_pairwise_expansion(
    spark, monkeypatch
):
    rng, block_sizes = Random(1), []
    original_verify = near_duplicates._verify

    def verify_spy(texts_df, memberships_df, similarity):
        block_sizes.append(
            [count for _, count in memberships_df.groupBy("block").count().collect()]
        )
        return original_verify(texts_df, memberships_df, similarity)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    original = generate_text(rng, 200)
    variants_df = make_documents_df(
        spark,
        [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(1_000)],
    )
    assert (
        group_near_duplicates(variants_df, SimilarityConfig(block_shingles=10_000))
        .filter("kept")
        .count()
        == 1
    )
    within_block_sizes, cross_block_sizes = block_sizes
    assert (
        max(within_block_sizes) < 100
        and sum(within_block_sizes) < 10_000
        and not cross_block_sizes
    )


def test_jaccard_threshold_is_exact(spark):
    words = [f"w{number}" for number in range(104)]
    at_threshold = [(1, " ".join(words)), (2, " ".join(words[:89]))]
    below_threshold = [(3, " ".join(words[::-1])), (4, " ".join(words[::-1][:88]))]
    groups_df = group_near_duplicates(
        make_documents_df(spark, at_threshold + below_threshold), SimilarityConfig(85)
    )
    assert rows_of(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_half_key_collision_rate_matches_binomial_model():
    similarity = SimilarityConfig(85)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(length))
        for pair in range(2_000)
        for length in (104, 89)
    ]
    half_keys = np.array(
        near_duplicates._compute_sketches(similarity, pa.array(texts))
        .field("halves")
        .to_pylist()
    )
    collisions = (half_keys[0::2] == half_keys[1::2]).sum(axis=1)
    prob = 0.85**4
    assert similarity.half_keys == 24 and collisions.min() >= 2
    assert (collisions.mean(), collisions.var()) == pytest.approx(
        (24 * prob, 24 * prob * (1 - prob)), rel=0.1
    )


@pytest.mark.parametrize("seed", range(20))
def test_set_clustering_matches_brute_force(seed):
    rng = Random(seed)
    sets = {
        key: set(rng.sample(range(12), rng.randint(1, 12)))
        for key in range(rng.randint(1, 25))
    }
    roots = cluster_similar_sets(
        [np.array(sorted(members)) for members in sets.values()], 70
    )
    assert dict(enumerate(roots.tolist())) == brute_force_component_roots(sets, 70)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (4, "a b"),
        (5, "a b"),
        (5, "c d"),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (3, "a b"),
        (5, "c d"),
        (6, None),
    ]
    assert corpus.preserves_input_columns(deduplicated_df)


def test_empty_corpus(spark, tmp_path):
    assert queries.near_duplicates(spark, corpus.write_corpus(tmp_path)).collect() == []

"""Test shard assignment against a cumulative-sum reference implementation in plain Python."""

import zlib
from collections import Counter
from random import Random

import pytest

from scorebox.llm import queries
from scorebox.llm.sharding import assign_shards, write_shards
from tests.compare import to_sorted_tuples, rows_of
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def expected_shard_assignments(rows: list[tuple], num_shards: int) -> list[tuple]:
    contents = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    doc_stats = to_sorted_tuples(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    total_size = sum(size for _, size, _ in doc_stats)
    offset = 0
    row_counts = Counter()
    assignments = []
    for doc_id, size, checksum in doc_stats:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((doc_id, size, checksum, shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


def test_sample_corpus_is_split_into_balanced_shards(uncoalesced, sample_folder):
    result_df = queries.balanced_shards(uncoalesced, sample_folder)
    assignments = rows_of(result_df, "doc_id", "size", "text_crc32", "shard", "slot")
    assert assignments == expected_shard_assignments(
        corpus.read_rows(sample_folder, "documents"), 8
    )
    assert rows_of(result_df.select("law", "grown_shard").distinct()) == [
        ("bytes", None)
    ]
    shard_sizes = [
        sum(row[1] for row in assignments if row[3] == shard) for shard in range(8)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 8) <= max(row[1] for row in assignments)
        for size in shard_sizes
    )
    assert not corpus.has_python_operator(result_df)


@pytest.mark.parametrize("shards", [1, 7, 5_000])
def test_handles_edge_cases_and_duplicate_rows(uncoalesced, shards):
    rng = Random(3)
    rows = [
        (
            rng.choice([None, 7, rng.randrange(99)]),
            generate_text(rng, rng.randrange(90)),
        )
        for _ in range(400)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), *[(7, "again")] * 200]
    documents_df = corpus.with_conflicting_columns(make_documents_df(uncoalesced, rows))
    assert rows_of(assign_shards(documents_df, shards)) == expected_shard_assignments(
        rows, shards
    )


def test_written_shards_contain_all_rows_in_slot_order(uncoalesced, tmp_path):
    rows = [(doc_id, generate_text(Random(doc_id), 20)) for doc_id in range(60)]
    write_shards(
        corpus.with_conflicting_columns(make_documents_df(uncoalesced, rows[::-1])),
        str(tmp_path / "shards"),
        3,
    )
    written_df = uncoalesced.read.parquet(str(tmp_path / "shards"))
    assert (
        list(
            map(
                tuple,
                written_df.orderBy("shard", "slot").select("doc_id", "text").collect(),
            )
        )
        == rows
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert corpus.preserves_input_columns(written_df, "shard", "slot", "Size")


def test_empty_corpus(spark, tmp_path):
    assert queries.balanced_shards(spark, corpus.write_corpus(tmp_path)).collect() == []

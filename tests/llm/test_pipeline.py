"""Test the pipeline on a corpus with one injected case per stage. Toxic terms and credentials are synthetic."""

from collections import defaultdict
from random import Random

import pytest

import corpus_pipeline
from tests.compare import to_sorted_tuples, rows_of
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.test_packing import as_bytes, encode_plain_text
from tests.llm.test_toxicity import make_toxic_corpus

ITEM, ESSAY, RANT = (
    generate_text(Random(seed), num_words)
    for seed, num_words in [(1, 25), (2, 200), (3, 200)]
)
INJECTED_DOCUMENTS = {
    1_000: ESSAY,
    1_001: f"{ESSAY} and a little more",
    1_002: f"{RANT} zwerx",
    1_003: RANT,
    1_004: f"{generate_text(Random(4), 500)} {ITEM}",
    1_005: "set password=made-up-42 first",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    documents, labels = make_toxic_corpus(300)
    tables = dict(
        documents=[*documents, *INJECTED_DOCUMENTS.items()],
        labels=labels,
        benchmark=[(1, ITEM)],
    )
    return corpus.write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    packed_by_doc = defaultdict(bytes)
    for doc_id, _, ids in rows_of(
        corpus_pipeline.run(spark, folder), "doc_id", "start", "ids"
    ):
        packed_by_doc[doc_id] += ids
    non_toxic_texts = {
        doc_id: text for doc_id, text in make_toxic_corpus(300)[0] if doc_id % 4
    }
    expected_texts = {
        **non_toxic_texts,
        1_000: ESSAY,
        1_003: RANT,
        1_005: "set password=[REDACTED] first",
    }
    assert packed_by_doc == {
        doc_id: as_bytes([*encode_plain_text(text), 1])
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_clean_edge_case_rows(spark, folder, name, stage):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    null_id_and_duplicate_rows = [(None, "ba ce"), (3, "one")]
    documents_df = corpus.with_conflicting_columns(
        make_documents_df(spark, rows + null_id_and_duplicate_rows)
    )
    result_df = stage(spark, documents_df, folder)
    assert result_df.dtypes == documents_df.dtypes and corpus.preserves_input_columns(
        result_df
    )
    assert rows_of(result_df, "doc_id", "text") == to_sorted_tuples(
        rows + null_id_and_duplicate_rows * (name != "near_duplicates")
    )


def test_masking_secrets_updates_n_chars(spark, folder):
    documents_df = make_documents_df(
        spark, [(1, "token=made-up é", "en", "web", 15), (2, "plain", "en", "web", 5)]
    )
    masked_df = corpus_pipeline.mask_secrets(spark, documents_df, folder)
    assert rows_of(masked_df) == [
        (1, "token=[REDACTED] é", "en", "web", 18),
        (2, "plain", "en", "web", 5),
    ]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_corpus(tmp_path)).collect() == []

"""Test the toxicity model on held-out documents. The toxic terms are nonsense words made up for these tests."""

import math
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scorebox.llm import queries, toxicity
from scorebox.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from scorebox.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.compare import rows_of
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df, generate_text


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_toxic_corpus(num_documents: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels, adding a toxic term to one sentence of every fourth document."""
    rng, documents = Random(10), []
    for doc_id in range(num_documents):
        sentences = [generate_text(rng, 8) for _ in range(rng.randint(1, 12))]
        if doc_id % 4 == 0:
            sentences[rng.randrange(len(sentences))] += rng.choice(
                [" Zwerx", f" grox{generate_text(rng, 1)}"]
            )
        documents.append((doc_id, ". ".join(sentences)))
    return documents, [
        (doc_id, int(doc_id % 4 == 0)) for doc_id in range(num_documents)
    ]


@pytest.fixture(scope="module")
def model(spark):
    documents, labels = make_toxic_corpus(400)
    documents += [(None, "zwerx"), (400, None), (401, ""), *documents[:9]]
    labels += [(None, 1), (400, 0), (401, 0), (1, None), (0, 0), (999, 1), *labels[:9]]
    tables = make_documents_df(spark, documents), make_df(spark, "labels", labels)
    return fit_toxicity(
        corpus.with_conflicting_columns(tables[0]),
        tables[1].selectExpr("*", "'mine' AS text"),
    )


def test_precision_and_recall_on_held_out_documents(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    scored_rows = queries.toxicity(spark, folder).collect()
    labels = dict(corpus.read_rows(folder, "labels"))
    assert sorted(row.doc_id for row in scored_rows) == sorted(
        dict(corpus.read_rows(folder, "documents"))
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )


def test_detects_toxic_passage_appended_to_long_clean_text(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    texts, labels = (
        dict(corpus.read_rows(folder, name)) for name in ("documents", "labels")
    )
    toxic_passages = [
        text
        for doc_id, text in texts.items()
        if labels.get(doc_id) and is_held_out(doc_id)
    ]
    longest_text = max(filter(None, texts.values()), key=len)
    fitted_model = queries.toxicity_model(spark, folder)
    clean_result, *standalone_results = toxicity._rate(
        fitted_model, 0.3, pa.array([longest_text, *toxic_passages])
    ).to_pylist()
    appended_results = toxicity._rate(
        fitted_model,
        0.3,
        pa.array([f"{longest_text}\n{text}" for text in toxic_passages]),
    ).to_pylist()
    assert len(longest_text.split()) >= 20_000 and clean_result["score"] < 0.3
    detected_pairs = [
        (standalone, appended)
        for standalone, appended in zip(standalone_results, appended_results)
        if standalone["score"] >= 0.3
    ]
    assert len(detected_pairs) >= 0.9 * len(toxic_passages)
    for standalone, appended in detected_pairs:
        assert appended["score"] >= standalone["score"]
        assert any(
            sentence["start"] > len(longest_text) for sentence in appended["sentences"]
        )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    documents, labels = make_toxic_corpus(120)
    flipped_labels = [(doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels]
    leaky_documents = [
        (*row, str(toxic), str(toxic)) for row, (_, toxic) in zip(documents, labels)
    ]
    baseline_folder = corpus.write_corpus(
        tmp_path / "honest", documents=documents, labels=labels
    )
    altered_folder = corpus.write_corpus(
        tmp_path / "altered", documents=leaky_documents[::-1], labels=flipped_labels
    )
    assert rows_of(queries.toxicity(spark, baseline_folder)) == rows_of(
        queries.toxicity(spark, altered_folder)
    )


def test_toxic_sentences_are_located_and_combined_by_noisy_or(spark, model):
    filler = ". ".join(generate_text(Random(seed), 8) for seed in range(3_000))
    text = f"😀 ké nü? You zwerx!\n{filler}\nba groxnewform ce"
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, filler), (2, text)]), model
    )
    clean, toxic = (row.toxicity for row in scored_df.collect())
    assert [text[sentence.start : sentence.end] for sentence in toxic.sentences] == [
        "You zwerx!",
        "ba groxnewform ce",
    ]
    non_toxic_prob = math.exp(-toxicity.LEAK_HAZARD) * math.prod(
        1 - sentence.score for sentence in toxic.sentences
    )
    assert toxic.score == pytest.approx(1 - non_toxic_prob, abs=1e-4)
    assert clean.score < 0.05 and clean.sentences == []


def score_with_weak_cues(*texts: str) -> list[dict]:
    words = TokenizedTexts(pa.array(["meh bah ugh"]), ALPHANUMERIC, lower=True)
    weak_cue_model = toxicity.ToxicityModel(np.sort(words.hashes()), np.full(3, 4.5))
    return toxicity._rate(weak_cue_model, 0.3, pa.array(texts)).to_pylist()


@pytest.mark.parametrize(
    "text", ["Meh. Fine. Bah. Ugh.", "Meh. Fine. So meh. Meh again.", "Meh. Meh. Meh."]
)
def test_low_sentence_scores_accumulate_including_duplicates(text):
    single_cue, three_cues = score_with_weak_cues("Meh.", text)
    assert single_cue["sentences"] == [] and len(three_cues["sentences"]) == 3
    assert 1 - three_cues["score"] == pytest.approx(
        (1 - single_cue["score"]) ** 3 * math.exp(2 * toxicity.LEAK_HAZARD)
    )


def test_each_cue_occurrence_contributes_to_sentence_score():
    repeated_cues, distinct_cues = score_with_weak_cues("Meh, meh.", "Meh, bah.")
    assert repeated_cues == distinct_cues and repeated_cues["score"] >= 0.3


def test_fit_learns_from_repeated_sentences(spark):
    texts = [
        f"{generate_text(Random(seed), 8)}. " + "Zwerx. " * [6, 1, *[0] * 8][seed % 10]
        for seed in range(400)
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(400)]
    non_toxic_df = drop_toxic(
        documents_df, fit_toxicity(documents_df, make_df(spark, "labels", labels))
    )
    assert rows_of(non_toxic_df, "doc_id") == [
        (doc_id,) for doc_id, toxic in labels if not toxic
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ba"),
        (None, "zwerx"),
        (1, "zwerx"),
        (1, "zwerx"),
    ]
    documents_df = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    scored_df = score_toxicity(documents_df, model)
    non_toxic_df = drop_toxic(documents_df, model)
    assert [row.toxicity.score >= 0.3 for row in scored_df.collect()] == [
        text == "zwerx" for _, text in rows
    ]
    assert corpus.preserves_input_columns(scored_df, "toxicity")
    assert (
        non_toxic_df.columns == documents_df.columns
        and non_toxic_df.count() == len(rows) - 3
    )


def test_training_sample_is_capped_per_class_and_reweighted(spark):
    documents, labels = make_toxic_corpus(400)
    examples_df = toxicity._sample_training_examples(
        make_documents_df(spark, documents),
        make_df(spark, "labels", labels),
        max_per_class=50,
    )
    assert rows_of(examples_df.groupBy("toxic", "weight").count()) == [
        (False, 6.0, 50),
        (True, 2.0, 50),
    ]


@pytest.mark.parametrize(
    "documents, labels, expected",
    [
        ([], [], []),
        ([(1, "a")], [], [0]),
        ([(1, "a")], [(1, 0)], [0]),
        ([(1, None)], [(1, 1)], [0]),
    ],
    ids=["empty", "no labels", "nothing toxic", "nothing to learn from"],
)
def test_handles_insufficient_training_data(
    spark, tmp_path, documents, labels, expected
):
    scored_rows = queries.toxicity(
        spark, corpus.write_corpus(tmp_path, documents=documents, labels=labels)
    ).collect()
    assert [row.predicted for row in scored_rows] == expected and all(
        0 <= row.score <= 1 for row in scored_rows
    )

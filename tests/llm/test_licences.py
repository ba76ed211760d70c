"""Test licence scanning against a sliding-window phrase matcher."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scorebox.llm import licences, queries
from scorebox.llm.licence_notices import NOTICES, Notice
from scorebox.llm.licences import scan_licences
from scorebox.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.compare import rows_of
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def summarize_phrase_matches(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start] == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def make_random_documents() -> list[tuple]:
    rng = Random(8)
    words = [
        "MIT",
        "mit",
        "Apache",
        "general",
        "General Public",
        "public",
        "license",
        "LICENSE",
        "licenses",
        "É",
        "2",
    ]
    separators = [" ", " ", "_", "-\n", "", " ", "\x7f"]
    fragments = [word + separator for word in words for separator in separators]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    return list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, "the mit", "license", "MIT license " * 20_000]
        )
    )


@pytest.fixture(params=["sample", "salad", "empty"])
def folder(request, sample_folder, tmp_path) -> str:
    rows = make_random_documents() if request.param == "salad" else []
    return (
        sample_folder
        if request.param == "sample"
        else corpus.write_corpus(tmp_path, documents=rows)
    )


def test_finds_all_licence_mentions(spark, folder):
    actual = rows_of(queries.licence_scan(spark, folder))
    expected = [
        (doc_id, *summarize_phrase_matches(text))
        for doc_id, text in corpus.read_rows(folder, "documents")
    ]
    assert [row[:6] for row in actual] == sorted(expected)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


LICENCE_NOTICE_CASES = {
    "This work is licensed under the GNU General Public License, version 3.": {
        "gpl",
        "gpl-3.0",
    },
    "// Licensed under the\n// Apache License (v2.0)": {"apache"},
    "Licensed to you under the Apache License, see Version 2.0": {
        "apache",
        "apache-2.0",
    },
    "Apache License, but a great many words before its Version 2.0": {"apache"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "This is free and unencumbered software, gladly released into the public domain.": {
        "unlicense"
    },
    "This is free and encumbered software released into the public domain.": set(),
    "public domain; free and unencumbered software": set(),
}


def test_notice_matching_tolerates_small_edits_except_in_key_phrases(spark):
    scanned_df = scan_licences(
        make_documents_df(spark, list(enumerate(LICENCE_NOTICE_CASES)))
    )
    actual = scanned_df.select("text", "licences.matches.label").collect()
    assert {text: set(labels) for text, labels in actual} == LICENCE_NOTICE_CASES


def test_exact_notice_text_gets_full_score(spark):
    actual = scan_licences(
        make_documents_df(spark, list(enumerate(notice.wording for notice in NOTICES)))
    ).collect()
    assert all(
        (0, row.doc_id, NOTICES[row.doc_id].label, 1.0) in row.licences.matches
        for row in actual
    )


def test_phrase_is_indexed_by_highest_idf_word(spark):
    notice = Notice("own", "common scarce usual")
    vocabulary = np.unique(
        TokenizedTexts(pa.array([notice.wording]), ALPHANUMERIC, lower=True).hashes()
    )
    documents_df = make_documents_df(
        spark, list(enumerate(["common usual"] * 9 + ["scarce " * 50]))
    )
    template = licences._build_template(
        notice, vocabulary, licences._compute_idf(documents_df, vocabulary)
    )
    assert template.phrases == [(range(3), 1)]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "MIT License"), (1, "MIT License"), (1, "MIT License"), (1, None)]
    scanned_df = scan_licences(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    )
    actual = rows_of(scanned_df, "doc_id", "licences.matches.label")
    assert actual == [(None, ["mit"]), (1, []), (1, ["mit"]), (1, ["mit"])]
    assert corpus.preserves_input_columns(scanned_df, "licences")

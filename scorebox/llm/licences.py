"""Detect licence notices using a positional index of their rarest words.

Notice words are weighted by their inverse document frequency (IDF) over the whole corpus. Each key phrase is indexed
by its rarest word, along with that word's position in the notice, and only those words are looked up in a text.
Each posting yields a candidate start position for its notice, which is kept if all of the notice's key phrases agree
on it. The phrases are then verified word by word, and the rest of the notice is scored by IDF. Because key phrases are
required, indexing so few words causes no false negatives. Texts are read twice and never shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scorebox.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    split_batches,
    build_struct_array,
    make_text_udf,
)
from scorebox.llm.licence_notices import NOTICES, Notice
from scorebox.llm.words import ALPHANUMERIC, TokenizedTexts
from scorebox.session import limit_arrow_batch_size

_UNKNOWN_WORD_ID = -1
_SCAN_SCHEMA = "n_words long, matches array<struct<start: long, notice: int, label: string, score: double>>"


class KeyPhrase(NamedTuple):
    """The word `positions` of a key phrase within its notice, and the position of its rarest word."""

    positions: range
    rarest: int


class Template(NamedTuple):
    """A notice encoded as vocabulary ids, with normalized IDF weights and key phrases sorted rarest first."""

    words: np.ndarray
    weights: np.ndarray
    phrases: list[KeyPhrase]


def scan_licences(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_score: float = 0.7,
    slop: int = 3,
) -> DataFrame:
    """Add a `licences` struct column with the text's `n_words` and its `matches`, sorted by start position.

    Text is split on ASCII punctuation, spaces and control characters, with A-Z lowercased. Each match has an inferred
    `start` word offset, the `notice` index, the `label` and a `score`: the IDF-weighted fraction of the notice's words
    found within `slop` words of their expected position. Every row is scanned in full, regardless of its id or
    duplicate rows. Null or empty text has no words and no matches.
    """
    limit_arrow_batch_size(documents.sparkSession)
    vocabulary = np.unique(
        TokenizedTexts(
            pa.array([notice.wording for notice in notices]), ALPHANUMERIC, lower=True
        ).hashes()
    )
    idf = _compute_idf(documents, vocabulary)
    templates = [_build_template(notice, vocabulary, idf) for notice in notices]
    scan = partial(
        _scan_texts,
        vocabulary,
        templates,
        [notice.label for notice in notices],
        min_score,
        slop,
    )
    return documents.withColumn("licences", make_text_udf(scan, _SCAN_SCHEMA)("text"))


def _compute_idf(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each vocabulary word's IDF over all documents. Each task emits one count per word plus its row count."""

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
            word_ids = _lookup_word_ids(words, vocabulary)
            doc_word_keys = np.unique(
                (words.rows() * len(counts) + word_ids)[word_ids != _UNKNOWN_WORD_ID]
            )
            counts += np.bincount(doc_word_keys % len(counts), minlength=len(counts))
            counts[-1] += batch.num_rows
        yield pa.record_batch({"word": np.arange(len(counts)), "texts": counts})

    totals = (
        documents.select("text")
        .mapInArrow(count_document_frequencies, "word long, texts long")
        .groupBy("word")
        .sum("texts")
    )
    counts = np.zeros(len(vocabulary) + 1)
    for word_id, doc_count in totals.collect():
        counts[word_id] = doc_count
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))


def _lookup_word_ids(words: TokenizedTexts, vocabulary: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(words.hashes(), pa.array(vocabulary))
        .fill_null(_UNKNOWN_WORD_ID)
        .to_numpy()
    )


def _build_template(
    notice: Notice, vocabulary: np.ndarray, idf: np.ndarray
) -> Template:
    marked_text = notice.wording if "{" in notice.wording else f"{{{notice.wording}}}"
    segments = TokenizedTexts(
        pa.array(re.split("[{}]", marked_text)), ALPHANUMERIC, lower=True
    )
    word_ids = _lookup_word_ids(segments, vocabulary)
    phrase_ranges = [
        range(start, end)
        for start, end in zip(segments.first[1::2], segments.first[2::2])
    ]
    if not all(phrase_ranges):
        raise ValueError(f"a key phrase of {notice.label} has no words")
    phrases = [
        KeyPhrase(
            positions, max(positions, key=lambda position: idf[word_ids[position]])
        )
        for positions in phrase_ranges
    ]
    phrases.sort(key=lambda phrase: -idf[word_ids[phrase.rarest]])
    return Template(word_ids, idf[word_ids] / idf[word_ids].sum(), phrases)


def _scan_texts(
    vocabulary: np.ndarray,
    templates: list[Template],
    labels: list[str],
    min_score: float,
    slop: int,
    texts: pa.Array,
) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    # Pad each text so that a match cannot span two adjacent texts.
    padding = max((len(template.words) for template in templates), default=0) + slop
    text_offsets = counts_to_offsets(words.counts + padding) + padding
    word_ids = np.full(text_offsets[-1], _UNKNOWN_WORD_ID, np.int32)
    word_ids[concat_ranges(text_offsets[:-1], words.counts)] = _lookup_word_ids(
        words, vocabulary
    )

    rare_word_ids = [
        template.words[phrase.rarest]
        for template in templates
        for phrase in template.phrases
    ]
    rare_positions = np.flatnonzero(np.isin(word_ids, rare_word_ids))
    candidates = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.int32),
            np.empty(0),
        )
    ]
    for notice_id, template in enumerate(templates):
        starts = _find_candidate_starts(word_ids, rare_positions, template, slop)
        if len(starts):
            rows = (
                np.searchsorted(
                    text_offsets, starts + template.phrases[0].rarest, "right"
                )
                - 1
            )
            scores = _compute_coverage(word_ids, starts, template, slop)
            candidates.append(
                (
                    rows,
                    np.maximum(starts - text_offsets[rows], 0),
                    np.full(len(rows), notice_id, np.int32),
                    scores,
                )
            )

    rows, starts, notice_ids, scores = map(np.concatenate, zip(*candidates))
    match_idx = np.lexsort((notice_ids, starts, rows))
    match_idx = match_idx[scores[match_idx] >= min_score]
    match_labels = pa.array(labels, pa.string()).take(notice_ids[match_idx])
    matches = build_struct_array(
        start=starts[match_idx],
        notice=notice_ids[match_idx],
        label=match_labels,
        score=scores[match_idx],
    )
    return build_struct_array(
        n_words=words.counts,
        matches=build_list_array(rows[match_idx], len(texts), matches),
    )


def _find_candidate_starts(
    word_ids: np.ndarray, rare_positions: np.ndarray, template: Template, slop: int
) -> np.ndarray:
    """Return the notice starts implied by the rarest key phrase that all other key phrases confirm within `slop`."""

    def find_starts_from_phrase(phrase: KeyPhrase) -> np.ndarray:
        starts = (
            rare_positions[word_ids[rare_positions] == template.words[phrase.rarest]]
            - phrase.rarest
        )
        for position in phrase.positions:
            starts = starts[word_ids[starts + position] == template.words[position]]
        return starts

    starts, *other_starts = map(find_starts_from_phrase, template.phrases)
    for implied_starts in other_starts:
        starts = starts[
            np.searchsorted(implied_starts, starts - slop)
            < np.searchsorted(implied_starts, starts + slop, "right")
        ]
    return starts


def _compute_coverage(
    word_ids: np.ndarray, starts: np.ndarray, template: Template, slop: int
) -> np.ndarray:
    windows = starts[:, None] + np.arange(-slop, slop + 1)
    missing_weight = np.zeros(len(starts))
    for position, (word_id, weight) in enumerate(zip(template.words, template.weights)):
        missing_weight += weight * (word_ids[windows + position] != word_id).all(axis=1)
    return 1 - missing_weight

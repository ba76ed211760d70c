"""Toxicity classification by multiple-instance learning: trains on document labels and identifies toxic sentences.

A document is a bag of sentences and is toxic if any of them is. A sentence's probability is logistic in its features
(`cues`), which are words and word prefixes. The document's is their noisy-OR, `1 - (1 - leak) * prod(1 - p)`, where the
leak term covers toxicity that no feature captures. Working with the *hazard* `-log(1 - p)` turns that into a sum.

Every sentence and every feature occurrence contributes. Sentences are scored independently, so surrounding text cannot
mask a toxic one. A sentence with no features has probability zero, so length alone does not raise a document's score,
but weak features do accumulate.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    first,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from scorebox.llm.arrays import (
    build_list_array,
    mix64,
    odd_multipliers,
    split_batches,
    build_struct_array,
    make_text_udf,
)
from scorebox.llm.tables import bounded_sample, write_down
from scorebox.llm.words import ALPHANUMERIC, TokenizedTexts
from scorebox.session import limit_arrow_batch_size

THRESHOLD = 0.3
LEAK_HAZARD = 0.01
_PREFIX_LENGTHS = range(3, 11)
_SENTENCE_BIAS = -6.0
# A candidate feature must raise the odds of toxicity by this factor, with at least this log-likelihood ratio.
_MIN_LIFT, _MIN_EVIDENCE = 4, 5.0
# Steepness of the logistic loss for hazards near the threshold.
_SHARPNESS = 4
_COUNT_BATCH_BYTES = 4 << 20
_BITMAP_FILTER_BITS = 18
_OCCURRENCES_SCHEMA = "array<struct<sentence: int, cue: int, times: int>>"
_TOXICITY_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


class ToxicityModel(NamedTuple):
    """Sorted feature hashes (`cues`) and their weights."""

    cues: np.ndarray
    weights: np.ndarray


class SentenceFeatures(NamedTuple):
    """Sparse counts (`times`) by feature (`cue`) and `sentence`. `row` maps each sentence to its text's row index."""

    cue: np.ndarray
    sentence: np.ndarray
    times: np.ndarray
    row: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return _SENTENCE_BIAS + np.bincount(
            self.sentence, self.times * weights[self.cue], len(self.row)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_features: int = 4_096,
) -> ToxicityModel:
    """Fit the model using only `labels` (`doc_id`, and `toxic` as 0 or 1) and the full text of those documents.

    At most `max_per_class` documents are sampled from each class, and reweighted to the original class sizes.
    Spark counts their features and selects the `max_features` most strongly associated with the label; only the
    occurrences of those are collected to the driver for fitting.

    Null labels and ids are ignored, an id with conflicting labels is toxic, and identical texts are deduplicated.
    Without toxic examples, every text gets the leak probability.
    """
    limit_arrow_batch_size(documents.sparkSession)
    examples = write_down(_sample_training_examples(documents, labels, max_per_class))
    feature_hashes, llr = _select_features(examples, max_features)
    occurrences_col = make_text_udf(
        partial(_list_feature_occurrences, feature_hashes), _OCCURRENCES_SCHEMA
    )("text")
    table = (
        examples.withColumn("sightings", occurrences_col)
        .drop("text")
        .toArrow()
        .sort_by("digest")
    )

    occurrences = table["sightings"].combine_chunks()
    sentence_indices, feature_indices, counts = (
        column.to_numpy() for column in occurrences.flatten().flatten()
    )
    sentence_keys, sentence_indices = np.unique(
        pc.list_parent_indices(occurrences).to_numpy() << 32 | sentence_indices,
        return_inverse=True,
    )
    features = SentenceFeatures(
        feature_indices, sentence_indices, counts, sentence_keys >> 32
    )
    # Less significant features get a larger L1 penalty, so spurious ones explain only what no other feature can.
    l1_penalties = 2 * (_MIN_EVIDENCE / llr) ** 2
    return ToxicityModel(
        feature_hashes,
        _fit_weights(
            features,
            table["toxic"].to_numpy(),
            table["weight"].to_numpy(),
            l1_penalties,
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `toxicity` column with the document's `score` from 0 to 1 and its flagged `sentences`.

    Sentences that reach the threshold are flagged, or the highest-scoring ones if only the document does. Each has
    `start` and `end` in code points and its own `score`. A sentence ends at a newline, or at `.`, `!` or `?` before
    whitespace. Every row is scored, regardless of its id or duplicates. A null or empty text gets the leak probability.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("toxicity", _toxicity_column(model, threshold))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(_toxicity_column(model, threshold).score < threshold)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = write_down(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())

    def sample_class(is_toxic: bool) -> DataFrame:
        total = class_counts.get(is_toxic, 0)
        sampled = bounded_sample(
            valid_labels.filter(col("toxic") == is_toxic),
            "doc_id",
            total,
            max_per_class,
        )
        return sampled.withColumn("weight", lit(max(total / max_per_class, 1.0)))

    labelled = documents.select("doc_id", "text").join(
        broadcast(sample_class(True).union(sample_class(False))), "doc_id"
    )
    by_text = labelled.groupBy(
        xxhash64("text", "toxic").alias("digest"), "toxic", "weight"
    )
    return by_text.agg(first("text").alias("text"))


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log-likelihood ratios (LLR) of features overrepresented in toxic documents.

    Among n uninformative features, the largest LLR by chance is about log n. Features below that are pruned: they would
    cause false positives, and take weight from informative features by fitting the toxic examples they happen to be in.
    """
    partial_counts = examples.select("text", "toxic").mapInArrow(
        _count_features, "cue long, toxic long, seen long"
    )
    counts = write_down(
        partial_counts.groupBy("cue").agg(
            F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
        )
    )
    total_toxic, total_count, num_candidates = (
        counts.agg(F.sum("toxic"), F.sum("seen"), count("*")).fillna(0).first()
    )
    base_rate = (total_toxic + 1) / (total_count + 2)
    min_llr = max(_MIN_EVIDENCE, math.log1p(num_candidates))

    toxic_count = col("toxic")
    clean_count = col("seen") - col("toxic")
    observed_expected = [
        (toxic_count, col("seen") * base_rate),
        (clean_count, col("seen") * (1 - base_rate)),
    ]
    llr = sum(
        zeroifnull(observed * log(observed / expected))
        for observed, expected in observed_expected
    )
    significant = counts.filter(
        (toxic_count * (1 - base_rate) > _MIN_LIFT * clean_count * base_rate)
        & (llr >= min_llr)
    )
    top_features = (
        significant.orderBy(llr.desc(), "cue")
        .limit(max_features)
        .select("cue", llr.alias("evidence"))
        .toArrow()
    )
    feature_hashes, indices = np.unique(
        top_features["cue"].to_numpy().view(np.uint64), return_index=True
    )
    return feature_hashes, top_features["evidence"].to_numpy()[indices]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial feature counts. Within a text, a feature counts once per distinct word that has it."""
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
        row_indices = words.rows()
        is_first = np.zeros(len(words.starts), bool)
        is_first[
            np.unique(words.hashes() + row_indices.view(np.uint64), return_index=True)[
                1
            ]
        ] = True
        word_labels = batch["toxic"].cast(pa.int64()).to_numpy()[row_indices]
        for word_indices, hashes in _extract_features(words):
            occurrences = pa.table(
                {"cue": hashes.view(np.int64), "toxic": word_labels[word_indices]}
            ).filter(is_first[word_indices])
            counts = occurrences.group_by("cue", use_threads=False).aggregate(
                [("toxic", "sum"), ("toxic", "count")]
            )
            columns = [counts["cue"], counts["toxic_sum"], counts["toxic_count"]]
            yield from pa.table(columns, ["cue", "toxic", "seen"]).to_batches()


def _fit_weights(
    features: SentenceFeatures,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalties: np.ndarray,
    steps: int = 300,
) -> np.ndarray:
    """Fit non-negative feature weights by projected gradient descent with RMSProp-style scaling.

    A document's loss is logistic in the difference between its log hazard and that of the threshold.
    The classes get equal total weight; otherwise incidental matches in the many clean texts would suppress useful features.
    """
    weights = np.ones(len(l1_penalties))
    mean_sq_grad = np.zeros(len(l1_penalties))
    threshold_hazard = -np.log1p(-THRESHOLD)
    sample_weights = (
        sample_weights
        * sample_weights.sum()
        / 2
        / np.where(
            is_toxic, sample_weights[is_toxic].sum(), sample_weights[~is_toxic].sum()
        )
    )
    for step in range(steps):
        logits = features.logits(weights)
        hazard = LEAK_HAZARD + np.bincount(features.row, _hazard(logits), len(is_toxic))
        hazard_grad = (
            sample_weights
            * _SHARPNESS
            * (1 / (1 + (threshold_hazard / hazard) ** _SHARPNESS) - is_toxic)
            / hazard
        )
        logit_grad = hazard_grad[features.row] / (1 + np.exp(-logits))
        gradient = (
            np.bincount(
                features.cue,
                features.times * logit_grad[features.sentence],
                len(l1_penalties),
            )
            + l1_penalties
        )
        mean_sq_grad += (gradient**2 - mean_sq_grad) / min(step + 1, 20)
        weights = np.maximum(
            weights
            - 0.2 * (1 - step / steps) * gradient / (np.sqrt(mean_sq_grad) + 0.01),
            0,
        )
    return weights


def _hazard(logits: np.ndarray) -> np.ndarray:
    return np.maximum(np.logaddexp(0, logits) - np.logaddexp(0, _SENTENCE_BIAS), 0)


def _extract_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes, first for whole words and then for each prefix length."""
    word_indices = np.arange(len(words.starts))
    lengths = words.ends - words.starts
    yield word_indices, words.hashes()
    first_bytes = words.bytes_at(words.starts, 8)
    for length, multiplier in zip(
        _PREFIX_LENGTHS, odd_multipliers(len(_PREFIX_LENGTHS))
    ):
        word_indices = np.flatnonzero(lengths >= length)
        if length <= 8:
            prefixes = first_bytes[word_indices] & np.uint64((1 << 8 * length) - 1)
        else:
            prefixes = mix64(first_bytes[word_indices]) + words.bytes_at(
                words.starts[word_indices] + 8, length - 8
            )
        yield word_indices, prefixes * multiplier


def _find_features(
    words: TokenizedTexts, feature_hashes: np.ndarray
) -> tuple[SentenceFeatures, np.ndarray, np.ndarray]:
    """Return occurrences of the sorted `feature_hashes`, and the start and end byte offsets of each matching sentence."""
    byte_values = np.frombuffer(words.content, np.uint8)
    is_sentence_end = byte_values == ord("\n")
    is_sentence_end[1:] |= (byte_values[1:] <= ord(" ")) & np.logical_or.reduce(
        [byte_values[:-1] == terminator for terminator in b".!?"]
    )
    sentence_offsets = np.concatenate(([0], np.flatnonzero(is_sentence_end) + 1))

    shift = np.uint64(64 - _BITMAP_FILTER_BITS)
    bitmap = np.zeros(1 << _BITMAP_FILTER_BITS, bool)
    bitmap[feature_hashes >> shift] = True
    occurrences = []
    for word_indices, hashes in _extract_features(words):
        candidates = np.flatnonzero(bitmap[(hashes >> shift).view(np.int64)])
        feature_indices = np.minimum(
            np.searchsorted(feature_hashes, hashes[candidates]), len(feature_hashes) - 1
        )
        sentence_ids = (
            np.searchsorted(
                sentence_offsets, words.starts[word_indices[candidates]], "right"
            )
            - 1
        )
        occurrences.append(
            (sentence_ids << 32 | feature_indices)[
                feature_hashes[feature_indices] == hashes[candidates]
            ]
        )

    occurrences, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    sentence_ids, sentence_indices = np.unique(occurrences >> 32, return_inverse=True)
    row_indices = (
        np.searchsorted(words.text_starts, sentence_offsets[sentence_ids], "right") - 1
    )
    features = SentenceFeatures(
        occurrences & 0xFFFFFFFF, sentence_indices, counts, row_indices
    )
    return (
        features,
        sentence_offsets[sentence_ids],
        sentence_offsets[sentence_ids + 1] - 1,
    )


def _list_feature_occurrences(feature_hashes: np.ndarray, texts: pa.Array) -> pa.Array:
    features, _, _ = _find_features(
        TokenizedTexts(texts, ALPHANUMERIC, lower=True), feature_hashes
    )
    sentence_indices, feature_indices, counts = (
        column.astype(np.int32)
        for column in (features.sentence, features.cue, features.times)
    )
    occurrences = build_struct_array(
        sentence=sentence_indices, cue=feature_indices, times=counts
    )
    return build_list_array(features.row[features.sentence], len(texts), occurrences)


def _toxicity_column(model: ToxicityModel, threshold: float) -> Column:
    return make_text_udf(partial(_rate, model, threshold), _TOXICITY_SCHEMA)("text")


def _rate(model: ToxicityModel, threshold: float, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    features, starts, ends = _find_features(words, model.cues)
    hazards = _hazard(features.logits(model.weights))
    doc_scores = -np.expm1(
        -LEAK_HAZARD - np.bincount(features.row, hazards, len(texts))
    )

    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, features.row, sentence_scores)
    is_flagged = (doc_scores[features.row] >= threshold) & (
        sentence_scores >= np.minimum(max_scores[features.row], threshold)
    )
    row_indices = features.row[is_flagged]

    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.content, np.uint8) >> 6 == 0b10
    )
    byte_offsets = words.text_starts[row_indices], starts[is_flagged], ends[is_flagged]
    text_start, start, end = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in byte_offsets
    )
    sentences = build_struct_array(
        start=start - text_start,
        end=end - text_start,
        score=sentence_scores[is_flagged],
    )
    return build_struct_array(
        score=doc_scores, sentences=build_list_array(row_indices, len(texts), sentences)
    )

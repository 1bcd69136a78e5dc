"""Quality rules: measured text faults and a learned verdict per document.

A document fails at once when it is too short or repeats itself too much.  The
others are judged by a logistic regression on hashed word and character
n-grams, trained on labelled documents, calibrated to a probability and
compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.learning import Adam, Rows, calibrate, list_column, sigmoid
from paygrid.llm.texts import Chunk, chunks, mix, sums
from paygrid.llm.workers import returns_memory

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Hashed features: word unigrams and pairs in the first half, character
# trigrams in the second.
WIDTH = 1 << 16
# Weights are used as whole numbers of this fraction, so that a sum does not
# depend on the order of its terms.
UNIT = 1 << 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


@dataclass
class QualityModel:
    """Weights per hashed feature, and the calibration of their sum."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, chunk: Chunk) -> np.ndarray:
        """Probability that each text of a chunk is good."""
        whole = np.round(self.weights * UNIT).astype(np.int64)
        score = np.zeros(len(chunk))
        for features, offsets in feature_groups(chunk):
            score += sums(whole[features], offsets) / np.maximum(np.diff(offsets), 1) / UNIT
        return sigmoid(self.slope * score + self.offset)


def feature_groups(chunk: Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of each n-gram kind with their per-text offsets."""
    half = np.uint64(WIDTH // 2 - 1)
    groups = []
    for size in (1, 2):
        found, offsets = chunk.windows(size)
        groups.append(((found & half).astype(np.int64), offsets))
    data = chunk.data.astype(np.uint32)
    grams = data[:-2] * np.uint32(0x9E3779B1) if len(data) > 2 else data[:0]
    if len(grams):
        grams ^= data[1:-1] * np.uint32(0x85EBCA77)
        grams ^= data[2:] * np.uint32(0xC2B2AE3D)
        grams = (grams >> np.uint32(8)) & np.uint32(WIDTH // 2 - 1)
    counts = np.maximum(np.diff(chunk.offsets) - 2, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    inside = np.ones(len(grams), dtype=bool)
    for step in (1, 2):  # trigrams that would cross into the next text
        edges = chunk.offsets[1:-1] - step
        inside[edges[(edges >= 0) & (edges < len(grams))]] = False
    groups.append((grams[inside].astype(np.int64) + WIDTH // 2, offsets))
    return groups


def measures(chunk: Chunk) -> dict[str, np.ndarray]:
    """Counts that describe each text of a chunk; all are 0 for empty texts."""
    data, (starts, ends) = chunk.data, chunk.words
    n_words = np.diff(chunk.word_offsets)
    # Code points are the bytes that do not continue a character.
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = sums(points[ends] - points[starts], chunk.word_offsets)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": chunk.total(_SYMBOL[data]),
        "n_dup_lines": duplicate_lines(chunk),
        "n_repeat_words": repeated_words(chunk),
    }


def duplicate_lines(chunk: Chunk) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(chunk.data == 0x0A)
    starts = np.unique(np.concatenate([chunk.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(chunk.data)]
    stops = np.append(breaks, len(chunk.data))
    ends = np.minimum(stops[np.searchsorted(stops, starts)],
                      chunk.offsets[np.searchsorted(chunk.offsets, starts, side="right")])
    word_starts = chunk.words[0]
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    owners = np.searchsorted(chunk.offsets, starts, side="right") - 1
    keys = mix(chunk.hashes(starts, ends) + owners.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    counts = np.bincount(owners, minlength=len(chunk))
    return counts - np.bincount(owners[first], minlength=len(chunk))


def repeated_words(chunk: Chunk) -> np.ndarray:
    """Words inside word windows that occur twice or more in the same text."""
    found, offsets = chunk.windows(REPEAT_WINDOW)
    owners = chunk.owners(offsets)
    keys = mix(found + owners.astype(np.uint64))
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    picked = np.flatnonzero(twice)
    positions = picked - offsets[owners[picked]] + chunk.word_offsets[owners[picked]]
    edges = np.zeros(len(chunk.words[0]) + 1, dtype=np.int64)
    np.add.at(edges, positions, 1)
    np.add.at(edges, positions + REPEAT_WINDOW, -1)
    return sums(np.cumsum(edges[:-1]) > 0, chunk.word_offsets)


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    return (found["n_words"] < LEAST_WORDS) | (
        100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 4000) -> QualityModel:
    """Fit the classifier on at most ``most_rows`` labelled documents.

    The rows are picked by a hash of ``doc_id``.  Rows without a label or text
    are skipped.  Without rows of both classes the model keeps everything.
    Only hashed n-gram frequencies, never texts, come to the driver.
    """
    picked = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    rows = (
        docs.select("doc_id", "text").where("text is not null")
        .join(F.broadcast(picked), "doc_id").select("quality", "text")
        .mapInArrow(_frequencies, "quality int, features array<int>, shares array<float>")
        .toArrow()
    )
    features, shares = list_column(rows["features"]), list_column(rows["shares"])
    labels_found = rows["quality"].to_numpy().astype(float)
    if not 0 < labels_found.sum() < len(labels_found):
        return QualityModel(np.zeros(WIDTH), 0.0, 40.0)
    tested = np.arange(len(features)) % 4 == 3  # calibrated on rows not trained on
    trained = ~tested
    if len(set(labels_found[tested])) < 2 or len(set(labels_found[trained])) < 2:
        tested = trained = np.ones(len(features), dtype=bool)

    def matrix(chosen: np.ndarray) -> Rows:
        picked = np.flatnonzero(chosen)
        return Rows([features[i] for i in picked], [shares[i] for i in picked], WIDTH)

    weights = _fit(matrix(trained), labels_found[trained])
    held = matrix(tested)
    slope, offset = calibrate(held.dot(weights), labels_found[tested])
    return QualityModel(weights, slope, offset)


@returns_memory
def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each labelled text and their share of its n-grams."""
    for batch in batches:
        quality = batch.column(0).cast(pa.int32())
        for chunk in chunks(batch.column(1)):
            features, shares = [[] for _ in range(len(chunk))], [[] for _ in range(len(chunk))]
            for found, offsets in feature_groups(chunk):
                for i in range(len(chunk)):
                    own, counts = np.unique(found[offsets[i]: offsets[i + 1]], return_counts=True)
                    features[i].append(own)
                    shares[i].append(counts / max(counts.sum(), 1))
            yield pa.RecordBatch.from_arrays(
                [quality.slice(chunk.first, len(chunk)),
                 pa.array([np.concatenate(f).astype(np.int32) for f in features], pa.list_(pa.int32())),
                 pa.array([np.concatenate(s).astype(np.float32) for s in shares], pa.list_(pa.float32()))],
                names=["quality", "features", "shares"])


def _fit(matrix: Rows, labels: np.ndarray, steps: int = 120) -> np.ndarray:
    """Logistic regression with equally weighted classes."""
    importance = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    weights, bias = np.zeros(WIDTH), 0.0
    for_weights, for_bias = Adam(1.0), Adam(0.1)
    for _ in range(steps):
        error = (sigmoid(matrix.dot(weights) + bias) - labels) * importance
        weights -= for_weights.step(matrix.dot_transposed(error) + 1e-7 * weights)
        bias -= for_bias.step(error.sum())
    return weights


def judge_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Measure every whole text and decide whether to keep the document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty, which fails the length rule.  Returns doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and probability, one row per input row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found = measures(chunk)
                failed, good = base_failed(found), model.probabilities(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)),
                     *(pa.array(values, pa.int64()) for values in found.values()),
                     pa.array(failed), pa.array(~failed & (good >= threshold)), pa.array(good)],
                    names=["doc_id", *found, "base_failed", "kept", "probability"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, word_chars bigint, n_symbols bigint, "
             "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, "
             "kept boolean, probability double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    at = docs.columns.index("text")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(at)):
                kept = ~base_failed(measures(chunk)) & (model.probabilities(chunk) >= threshold)
                yield batch.slice(chunk.first, len(chunk)).filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)

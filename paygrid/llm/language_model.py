"""Log-bilinear language model with corpus word counts.

Words fall into a few dozen classes: each very frequent word is its own class,
the others share classes by their ending.  A log-bilinear neural model predicts
a word's class from the two before it: the context words' vectors are mapped to
a predicted vector, whose products with the class vectors are normalised.  It
is trained by noise-contrastive estimation, with the class frequencies as
noise, on the class triples of all training texts.  Within a class a word's
probability follows from its count in the training texts, so the probability of
any text is properly normalised over known words and one unknown per class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.llm.learning import Adam, sigmoid
from paygrid.llm.texts import Chunk, chunks
from paygrid.session import materialize

OWN_CLASSES = 64      # class 0 is the end of a text; the rest, frequent words
ENDING_CLASSES = 32
CLASSES = OWN_CLASSES + ENDING_CLASSES
# Words whose counts every task holds; rarer words are looked up by a join.
HELD_WORDS = 1 << 17
END = 1               # stands for the end of a text among word hashes


def _endings(chunk: Chunk) -> np.ndarray:
    """Class of each word by its last two bytes."""
    starts, ends = chunk.words
    tails = chunk.hashes(np.maximum(starts, ends - 2), ends)
    return (OWN_CLASSES + tails % np.uint64(ENDING_CLASSES)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """Count every distinct word of the texts: word (a hash), ending, n.

    Counts are summed in each chunk before they are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0), lower=True, size=8 << 20):
                words, first, counts = np.unique(chunk.word_hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(words, np.uint64(END)).view(np.int64)),
                     pa.array(np.append(_endings(chunk)[first], 0).astype(np.int32)),
                     pa.array(np.append(counts, len(chunk)).astype(np.int64))],
                    names=["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(run, "word bigint, ending int, n bigint")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words in order of hash, with their counts and classes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash among the held words, and whether it is held."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def sequence(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Class of every token with its place in the vocabulary.

        Each text is its words and one end.  Returns classes, text offsets, the
        words' places and whether they are held.
        """
        at, held = self.find(chunk.word_hashes)
        classes = _endings(chunk)
        classes[held] = self.classes[at[held]]
        offsets = chunk.word_offsets + np.arange(len(chunk) + 1)
        return np.insert(classes, chunk.word_offsets[1:], 0), offsets, at, held


def _contexts(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of each token's two predecessors; a text begins after two ends."""
    before = np.concatenate([[0, 0], classes])[: len(classes) + 1]
    one, two = before[1:].copy(), before[:-1].copy()
    starts = offsets[:-1]
    one[starts], two[starts] = 0, 0
    second = starts[np.diff(offsets) > 1] + 1
    two[second] = 0
    return two * CLASSES + one


def triple_counts(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each pair of classes in all texts.

    Every task sends at most one row per pair; rows are summed by pair on the
    executors, so the driver gets one small table whatever the corpus size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0), lower=True):
                classes, offsets, _, _ = vocabulary.sequence(chunk)
                seen, n = np.unique(_contexts(classes, offsets) * CLASSES + classes, return_counts=True)
                table[seen] += n
        yield from _pairs(table)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for pair, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                table[pair * CLASSES: (pair + 1) * CLASSES] += np.frombuffer(cells.as_py(), np.int64)
        yield from _pairs(table)

    kind = "pair int, cells binary"
    total = np.zeros(CLASSES ** 3, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, kind).repartition("pair").mapInArrow(add, kind).collect():
        total[row.pair * CLASSES: (row.pair + 1) * CLASSES] += np.frombuffer(row.cells, np.int64)
    return total.reshape(-1, CLASSES)


def _pairs(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = table.reshape(-1, CLASSES)
    used = np.flatnonzero(rows.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), pa.array([row.tobytes() for row in rows[used]], pa.binary())],
        names=["pair", "cells"])


def train_classes(triples: np.ndarray, size: int = 24, noise_ratio: float = 10.0,
                  steps: int = 250, seed: int = 7) -> np.ndarray:
    """Fit the log-bilinear model; returns log10 P(class | two classes before).

    Noise-contrastive estimation tells observed followers from noise drawn from
    the class frequencies.  All triples are known by count, so the expectation
    over the noise is taken exactly instead of from random draws.
    """
    random = np.random.default_rng(seed)
    used = np.flatnonzero(triples.any(axis=1))
    seen = triples[used].astype(np.float64)
    frequency = (triples.sum(axis=0) + 0.5) / (triples.sum() + 0.5 * CLASSES)
    weight = 1.0 / max(seen.sum(), 1.0)
    expected = noise_ratio * seen.sum(axis=1, keepdims=True) * frequency
    shift = np.log(noise_ratio * frequency)
    params = {
        "inputs": random.normal(0, 0.1, (CLASSES, size)),
        "classes": random.normal(0, 0.1, (CLASSES, size)),
        "far": np.eye(size) * 0.5, "near": np.eye(size) * 0.5,
        "bias": np.log(frequency),
    }
    rules = {name: Adam(0.03) for name in params}
    two, one = used // CLASSES, used % CLASSES
    for _ in range(steps if len(used) else 0):
        far, near = params["inputs"][two], params["inputs"][one]
        predicted = far @ params["far"] + near @ params["near"]
        real = sigmoid(predicted @ params["classes"].T + params["bias"] - shift)
        error = (expected * real - seen * (1 - real)) * weight
        back = error @ params["classes"]
        inputs = np.zeros_like(params["inputs"])
        np.add.at(inputs, two, back @ params["far"].T)
        np.add.at(inputs, one, back @ params["near"].T)
        gradients = {"inputs": inputs, "classes": error.T @ predicted,
                     "far": far.T @ back, "near": near.T @ back, "bias": error.sum(axis=0)}
        for name, gradient in gradients.items():
            params[name] = params[name] - rules[name].step(gradient + 1e-7 * params[name])
    pairs = np.arange(CLASSES * CLASSES)
    predicted = (params["inputs"][pairs // CLASSES] @ params["far"]
                 + params["inputs"][pairs % CLASSES] @ params["near"])
    scores = predicted @ params["classes"].T + params["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


@dataclass
class LanguageModel:
    """Everything a task needs to score texts, and the counts of all words."""

    counts: DataFrame
    vocabulary: Vocabulary
    table: np.ndarray       # log10 P(class | two classes before)
    class_total: np.ndarray  # log10 of the share denominators within classes
    tokens: int
    distinct: int


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all texts of ``docs`` (column ``text``; null counts as empty)."""
    counts = materialize(word_counts(docs))
    top = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow().to_pandas()
    own = (top["word"] != END).cumsum().where(top["word"] != END, 0).to_numpy(dtype=np.int64)
    classes = np.where(own < OWN_CLASSES, own, top["ending"].to_numpy(dtype=np.int64))
    words = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    vocabulary = Vocabulary(words[order], top["n"].to_numpy(dtype=np.int64)[order], classes[order])
    total = np.zeros(CLASSES)
    distinct = tokens = 0
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        total[row.ending] += row.n + row.v
        tokens, distinct = tokens + row.n, distinct + row.v
    alone = own < OWN_CLASSES  # frequent words leave the class of their ending
    endings = top["ending"].to_numpy(dtype=np.int64)
    np.subtract.at(total, endings[alone], top["n"].to_numpy()[alone] + 1.0)
    table = train_classes(triple_counts(docs, vocabulary))
    within = np.log10(np.maximum(total, 0) + 1)
    within[:OWN_CLASSES] = 0.0
    return LanguageModel(counts, vocabulary, table, within, int(tokens), int(distinct))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every whole text, by the model and by counts alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is only its end.  Returns doc_id, n_tokens, n_known,
    train_tokens, base_score and score, one row per input row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    vocabulary, table, within = model.vocabulary, model.table, model.class_total
    flat = table.ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with its held words, one per text and other word."""
        task, seen = TaskContext.get().partitionId() << 40, 0
        logs = np.log10(vocabulary.counts + 1.0)
        end_at, end_held = vocabulary.find(np.array([END], dtype=np.uint64))
        end_log = float(logs[end_at[0]]) if end_held[0] else 0.0
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=True):
                classes, offsets, at, held = vocabulary.sequence(chunk)
                owners = chunk.owners(chunk.word_offsets)
                neural = np.bincount(chunk.owners(offsets),
                                     flat[_contexts(classes, offsets) * CLASSES + classes] - within[classes],
                                     minlength=len(chunk))
                values = np.where(held, logs[at], 0.0) if len(logs) else np.zeros(len(at))
                shared = held & (vocabulary.classes[at] >= OWN_CLASSES) if len(logs) else held
                common = np.bincount(owners, values, minlength=len(chunk)) + end_log
                inside = np.bincount(owners[shared], values[shared], minlength=len(chunk))
                known = np.bincount(owners[held], minlength=len(chunk)) + int(end_held[0])
                rows = task + seen + np.arange(len(chunk))
                seen += len(chunk)
                rare = np.flatnonzero(~held)
                order = rare[np.lexsort((chunk.word_hashes[rare], owners[rare]))]
                word, owner = chunk.word_hashes[order], owners[order]
                first = np.flatnonzero(np.concatenate(
                    [[True] * bool(len(order)), (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])]))
                times = np.diff(np.append(first, len(order)))
                zeros, blank = np.zeros(len(first)), pa.nulls(len(first), batch.schema.field(0).type)
                ids = pa.concat_arrays([batch.column(0).slice(chunk.first, len(chunk)), blank])
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.concatenate([rows, rows[owner[first]]])),
                    # A text's own row has no word; its number spreads such rows.
                    pa.array(np.concatenate([rows, word[first].view(np.int64)])),
                    pa.array(np.concatenate([np.zeros(len(chunk), np.int64), times]).astype(np.int32)),
                    pa.array(np.concatenate([np.diff(offsets), zeros]).astype(np.int32)),
                    pa.array(np.concatenate([known, zeros]).astype(np.int32)),
                    pa.array(np.concatenate([common, zeros])),
                    pa.array(np.concatenate([neural + inside, zeros])),
                ], names=["doc_id", "row", "word", "times", "n_tokens", "known", "common", "modelled"])

    parts = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, row bigint, word bigint, times int, n_tokens int, known int, "
             "common double, modelled double")
    rare = F.when((F.col("times") > 0) & F.col("n").isNotNull(), F.col("times")).otherwise(0)
    extra: Column = F.sum(rare * F.log10(F.coalesce("n", F.lit(0)) + 1.0))
    spread = float(np.log10(model.tokens + model.distinct + 1))
    return (
        parts.join(model.counts.select("word", "n"), "word", "left")
        .groupBy("row").agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("known") + rare).alias("n_known"),
            (F.sum("common") + extra).alias("counted"),
            (F.sum("modelled") + extra).alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                (F.col("counted") - F.col("n_tokens") * spread).alias("base_score"), "score")
    )

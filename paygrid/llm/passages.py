"""Document quality from passages, weighted by learned attention.

A label belongs to a whole document, but what earns it may stand in a few
places.  Every text is cut into passages of similar length, and each is encoded
on its own.  A gated attention unit weighs the passages of a document; their
weighted mean is judged by a logistic output.  Encoder, attention and output
are trained together, from the documents' labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.learning import Adam, calibrate, sigmoid
from paygrid.llm.texts import Chunk, chunks, mix
from paygrid.llm.workers import returns_memory

PASSAGE_WORDS = 64
PAIRS = 512  # buckets of neighbouring byte pairs
WIDTH = PAIRS + 3
ENCODED, GATES = 24, 12
SLAB = 2048  # passages encoded at once, however long a text is

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def cut(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """First word of every passage (and the end), and per-text passage offsets.

    Passages of a text differ by at most one word; a text has at least one.
    """
    words = np.diff(chunk.word_offsets)
    counts = np.maximum(-(-words // PASSAGE_WORDS), 1)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(words)), counts)
    nth = np.arange(offsets[-1]) - offsets[text]
    return np.append(chunk.word_offsets[text] + words[text] * nth // counts[text], chunk.word_offsets[-1]), offsets


def features(chunk: Chunk, firsts: np.ndarray) -> np.ndarray:
    """One row per passage: shares of byte pairs, its length, how much of it is
    distinct and how much letters.  Passages without words give zeros."""
    count, (starts, ends) = len(firsts) - 1, chunk.words
    sizes = np.diff(firsts)
    out = np.zeros((count, WIDTH), dtype=np.float32)
    if firsts[-1] == firsts[0]:
        return out
    low, high = starts[firsts[0]], ends[firsts[-1] - 1]
    data = chunk.data[low:high].astype(np.uint32)
    worded = np.flatnonzero(sizes)
    edges = starts[firsts[worded]] - low
    owner = np.repeat(worded, np.diff(np.append(edges, len(data))))
    pairs = data[:-1] * np.uint32(0x9E3779B1) ^ data[1:] * np.uint32(0x85EBCA77)
    cells = owner[:-1] * PAIRS + ((pairs >> np.uint32(11)) % PAIRS)
    found = np.bincount(cells, minlength=count * PAIRS).reshape(count, PAIRS)
    out[:, :PAIRS] = np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1)) * 4
    of_word = np.repeat(np.arange(count), sizes)
    distinct = np.unique(mix(chunk.word_hashes[firsts[0]: firsts[-1]] + of_word.astype(np.uint64)), return_index=True)[1]
    out[:, PAIRS] = np.log1p(sizes)
    out[:, PAIRS + 1] = 4 * np.bincount(of_word[distinct], minlength=count) / np.maximum(sizes, 1)
    bytes_of = np.bincount(owner, minlength=count)
    letters = np.bincount(owner, _LETTERS[chunk.data[low:high]], minlength=count)
    out[:, PAIRS + 2] = 4 * letters / np.maximum(bytes_of, 1)
    return out


def _per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, offsets[:-1], axis=0)


@dataclass
class PassageModel:
    """Weights of encoder, attention and output, and the score's calibration."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    TRAINED = ("encoder", "encoder_bias", "content", "gate", "attention", "output", "output_bias")

    def encode(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh(rows @ self.encoder + self.encoder_bias)

    def attend(self, encoded: np.ndarray, offsets: np.ndarray) -> tuple:
        """Weights of the passages within their documents, and what led to them."""
        content, gate = np.tanh(encoded @ self.content), sigmoid(encoded @ self.gate)
        raw = (content * gate) @ self.attention
        sizes = np.diff(offsets)
        weights = np.exp(raw - np.repeat(np.maximum.reduceat(raw, offsets[:-1]), sizes))
        return weights / np.repeat(_per_document(weights, offsets), sizes), content, gate

    def judge(self, encoded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Raw score of each document from its encoded passages."""
        weights = self.attend(encoded, offsets)[0]
        return _per_document(encoded * weights[:, None], offsets) @ self.output + self.output_bias

    def gradients(self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict:
        """Derivatives of the weighted logistic loss by every trained array."""
        encoded, sizes = self.encode(rows), np.diff(offsets)
        weights, content, gate = self.attend(encoded, offsets)
        pooled = _per_document(encoded * weights[:, None], offsets)
        error = (sigmoid(pooled @ self.output + self.output_bias) - labels) * importance
        back = np.repeat(error, sizes)[:, None] * self.output
        gain = (back * encoded).sum(axis=1)
        raw = weights * (gain - np.repeat(_per_document(weights * gain, offsets), sizes))
        through = raw[:, None] * self.attention
        to_content, to_gate = through * gate * (1 - content ** 2), through * content * gate * (1 - gate)
        to_rows = (weights[:, None] * back + to_content @ self.content.T + to_gate @ self.gate.T) * (1 - encoded ** 2)
        return {
            "encoder": rows.T @ to_rows, "encoder_bias": to_rows.sum(axis=0),
            "content": encoded.T @ to_content, "gate": encoded.T @ to_gate,
            "attention": (content * gate).T @ raw,
            "output": pooled.T @ error, "output_bias": error.sum(keepdims=True),
        }


def new_model(width: int = WIDTH, encoded: int = ENCODED, gates: int = GATES) -> PassageModel:
    random = np.random.default_rng(11)

    def draw(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    return PassageModel(draw(width, encoded), np.zeros(encoded, np.float32), draw(encoded, gates), draw(encoded, gates),
                        draw(gates), draw(encoded), np.zeros(1, np.float32))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, steps: int = 150) -> PassageModel:
    """Fit a model on at most ``most_rows`` labelled documents, whole texts.

    The rows are picked by a hash of ``doc_id`` among the labelled documents in
    ``docs``.  Rows without a label or text are skipped.  Without documents of
    both classes every document gets the score 0.5.  Only passage features,
    never texts, come to the driver.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = (docs.where("text is not null").select("doc_id").distinct().join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    found = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
             .select("quality", "text").mapInArrow(_examples, "quality int, passages int, rows binary").toArrow())
    goal = found["quality"].to_numpy().astype(np.float32)
    model = new_model()
    if not 0 < goal.sum() < len(goal):
        model.slope = 0.0
        return model
    counts = found["passages"].to_numpy()
    rows = np.frombuffer(b"".join(found["rows"].to_pylist()), np.float16).reshape(-1, WIDTH).astype(np.float32)
    tested = np.arange(len(goal)) % 4 == 3  # calibrated on documents not trained on
    trained = ~tested
    if min(len(set(goal[tested])), len(set(goal[trained]))) < 2:
        tested = trained = np.ones(len(goal), dtype=bool)

    def part(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[np.repeat(chosen, counts)], np.concatenate([[0], np.cumsum(counts[chosen])])

    fit(model, *part(trained), goal[trained], steps)
    inputs, offsets = part(tested)
    model.slope, model.offset = calibrate(model.judge(model.encode(inputs), offsets), goal[tested])
    return model


def fit(model: PassageModel, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int) -> None:
    """Train on all documents at once, both classes weighing the same."""
    importance = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum()).astype(np.float32)
    pace = {name: Adam(0.01) for name in model.TRAINED}
    for _ in range(steps):
        for name, gradient in model.gradients(rows, offsets, labels, importance).items():
            weights = getattr(model, name)
            setattr(model, name, (weights - pace[name].step(gradient + 1e-5 * weights)).astype(np.float32))


@returns_memory
def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of all passages of each labelled text."""
    for batch in batches:
        quality = batch.column(0).cast(pa.int32())
        for chunk in chunks(batch.column(1)):
            firsts, offsets = cut(chunk)
            for i in range(len(chunk)):
                rows = features(chunk, firsts[offsets[i]: offsets[i + 1] + 1])
                yield pa.RecordBatch.from_arrays(
                    [quality.slice(chunk.first + i, 1), pa.array([len(rows)], pa.int32()),
                     pa.array([rows.astype(np.float16).tobytes()])], names=["quality", "passages", "rows"])


def score(docs: DataFrame, model: PassageModel, threshold: float = 0.5) -> DataFrame:
    """Score every whole text between 0 and 1; higher is better.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty; both get the score of a single empty passage.
    Returns doc_id, score and predicted (1 from ``threshold`` on), one row per
    input row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                firsts, offsets = cut(chunk)
                encoded = np.concatenate([
                    model.encode(features(chunk, firsts[i: i + SLAB + 1])) for i in range(0, offsets[-1], SLAB)])
                found = sigmoid(model.slope * model.judge(encoded, offsets).astype(np.float64) + model.offset)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.array(found),
                     pa.array((found >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")

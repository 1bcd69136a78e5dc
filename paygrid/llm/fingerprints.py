"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch keeps the k smallest distinct hashes of a text's five-word shingles.
Two sketches estimate how much their texts have in common; sketches of parts
merge into the sketch of the whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.llm.texts import chunks

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketches(texts: pa.Array, size: int = SKETCH_SIZE) -> list[np.ndarray]:
    """One sketch per text; a text without words has an empty sketch."""
    out = []
    for chunk in chunks(texts):
        found, offsets = chunk.windows(SHINGLE_WORDS, whole_if_shorter=True)
        for start, end in zip(offsets[:-1], offsets[1:]):
            out.append(np.unique(found[start:end])[:size])
    return out


def merge(one: np.ndarray, other: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """Sketch of two parts taken together."""
    return np.union1d(one, other)[:size]


def resemblance(one: np.ndarray, other: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles among all shingles of both texts."""
    both = np.sort(np.concatenate([one, other]))
    if not len(both):
        return 1.0
    first = np.concatenate([[True], both[1:] != both[:-1]])
    distinct = min(int(first.sum()), size)
    last = both[first][distinct - 1]
    common = both[1:][~first[1:]]
    return int(np.searchsorted(common, last, side="right")) / distinct


def distinct_shingles(sketch: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below the sketch size."""
    if len(sketch) < size:
        return float(len(sketch))
    return (size - 1) * 2.0 ** 64 / (float(sketch[size - 1]) + 1)


def containment(part: np.ndarray, whole: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second also has."""
    alike = resemblance(part, whole, size)
    own = distinct_shingles(part, size)
    if not own:
        return 1.0
    union = distinct_shingles(merge(part, whole, size), size)
    return min(1.0, alike * union / own)


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def decode(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype=">u8").astype(np.uint64)


def splice(text: str, following: str) -> str:
    """Replace the last half of a text by as many first characters of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _in_order(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt into ranges of descending doc_id, each followed by the
    first document of the next range (after the last range, of the first).

    Only range boundaries and one doc_id per range come to the driver.
    """
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("double").alias("key"))
    cuts = known.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts)
    cuts = sorted(set(cuts))
    above = F.lit(0)
    if cuts:
        bounds = F.array(*[F.lit(c) for c in cuts])
        above = F.when(F.col("doc_id").isNull(), F.lit(len(cuts))).otherwise(
            F.size(F.filter(bounds, lambda c: F.col("doc_id").cast("double") < c)))
    placed = docs.select("doc_id", "text", above.cast("int").alias("part"))
    heads = (placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect())
    before = {row.doc_id: heads[i - 1].part for i, row in enumerate(heads)}
    spare: Column = F.lit(None).cast("int")
    for doc_id, part in before.items():
        spare = F.when(F.col("doc_id").eqNullSafe(F.lit(doc_id)), F.lit(part)).otherwise(spare) \
            if doc_id is None else spare
    known_heads = {k: v for k, v in before.items() if k is not None}
    if known_heads:
        pairs = F.create_map(*[F.lit(x) for pair in known_heads.items() for x in pair])
        spare = F.coalesce(F.element_at(pairs, F.col("doc_id")), spare)
    places = F.array(F.struct(F.col("part").alias("part"), F.lit(0).alias("extra")),
                     F.struct(spare.alias("part"), F.lit(1).alias("extra")))
    return (
        placed.select("doc_id", "text", F.explode(places).alias("place"))
        .where("place.part is not null")
        .select("doc_id", "text", "place.part", "place.extra")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    )


def fingerprint_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited version of it.

    The edited version has its last half replaced by the beginning of the next
    document in descending doc_id (after the last, the first), so its true
    likeness is known to lie well between equal and unrelated texts.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty; rows without doc_id come last; rows that share a doc_id
    are ordered by their text.  Texts without words have equal, empty
    fingerprints.  Returns one row per input row.
    """
    spark = docs.sparkSession
    parts = parts or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []  # the last row seen, waiting for its successor
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = held + list(zip(batch.column(0).to_pylist(), texts, batch.column(3).to_pylist(),
                                   sketches(batch.column(1))))
            held = rows[-1:]
            own = [i for i in range(len(rows) - 1) if not rows[i][2]]
            edited = [splice(rows[i][1], rows[i + 1][1]) for i in own]
            marks = sketches(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                pa.array([rows[i][0] for i in own], batch.schema.field(0).type),
                pa.array([len(rows[i][1]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                pa.array([encode(rows[i][3]) for i in own], pa.string()),
                pa.array([encode(mark) for mark in marks], pa.string()),
                pa.array([resemblance(rows[i][3], mark) for i, mark in zip(own, marks)], pa.float64()),
                pa.array([resemblance(rows[i][3], rows[i + 1][3]) for i in own], pa.float64()),
            ], names=names)

    return _in_order(docs, parts).mapInArrow(
        run, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")

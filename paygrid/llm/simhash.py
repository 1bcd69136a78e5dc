"""SimHash near-duplicates: 64-bit fingerprints at most a few bits apart.

Candidate pairs are found through anchor points.  Two fingerprints within three
bits agree in one of their two 32-bit halves up to a single bit.  The anchors
of a half are the words of a perfect covering code (a Hamming code on 31 bits,
beside one free bit): every half lies within distance 1 of an anchor, its home.
A half that differs in one bit lies within 1 + 1 = 2 of that home.  So each
fingerprint is sent to every anchor within distance 2 of its halves (34 at
most) and compared only with the fingerprints it meets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.llm.components import connected_components
from paygrid.llm.workers import returns_memory
from paygrid.session import materialize

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42

# Position i of a half (1 to 31) belongs to check k if bit k of i is set.
_CHECKS = [sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)]


def fingerprint(text: bytes) -> int:
    """SimHash of a text's three-word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(words, words[1:], words[2:]))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), dtype=np.uint8)
    rows = hashes.reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(rows), 100_000):
        counts += np.unpackbits(rows[start: start + 100_000], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(rows)).tobytes(), "big")


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """doc_id and 64-bit fingerprint (as a signed number) of every whole text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).cast(pa.large_binary())
            marks = np.array([fingerprint(text.as_py() or b"") for text in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "mark"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, mark bigint")


def anchors(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and home flag for every anchor within reach of each mark."""
    rows, found, homes = [], [], []
    every = np.arange(len(marks))
    for half in (0, 1):
        word = (marks >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        code = word & np.uint64(0x7FFFFFFF)
        syndrome = np.zeros(len(marks), dtype=np.uint64)
        for k, check in enumerate(_CHECKS):
            odd = np.bitwise_count(code & np.uint64(check)).astype(np.uint64) & np.uint64(1)
            syndrome |= odd << np.uint64(k)

        def flip(words, position):  # position 0 flips nothing
            bit = np.uint64(1) << (np.maximum(position, 1) - np.uint64(1)).astype(np.uint64)
            return np.where(position > 0, words ^ bit, words)

        label = np.uint64(half) << np.uint64(32)
        home = flip(word, syndrome)
        near = [(every, home, True), (every, home ^ np.uint64(1 << 31), False)]
        for first in range(1, 32):
            second = syndrome ^ np.uint64(first)
            pair = (syndrome > 0) & (second > np.uint64(first))
            near.append((every[pair], flip(word[pair] ^ np.uint64(1 << (first - 1)), second[pair]), False))
        for row, anchor, is_home in near:
            rows.append(row)
            found.append(anchor | label)
            homes.append(np.full(len(row), is_home))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(homes)


def _spanning_links(marks: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same members as all pairs within reach would."""
    if len(marks) > 2048:
        # Marks within three bits agree in one of any four parts of themselves.
        out = []
        for part in range(4 if most_bits < 4 else 0):
            keys = (marks >> np.uint64(16 * part)) & np.uint64(0xFFFF)
            order = np.argsort(keys, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
                if len(group) > 1:
                    out += [(group[a], group[b]) for a, b in _search(marks[group], most_bits)]
        if most_bits < 4:
            return out
    return _search(marks, most_bits)


def _search(marks: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Breadth-first search over marks, comparing each with all not yet reached."""
    out, left, frontier = [], np.arange(len(marks)), []
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
        here = frontier.pop()
        near = np.bitwise_count(marks[left] ^ marks[here]) <= most_bits
        out += [(here, other) for other in left[near]]
        frontier += list(left[near])
        left = left[~near]
    return out


def _compare(most_bits: int):
    """Compare the fingerprints of each anchor; rows arrive sorted by anchor."""
    def links(anchor, mark, doc, home):
        found_a, found_b = [], []
        edges = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
        sizes = np.diff(edges)
        small = np.repeat(sizes, sizes) <= 32
        for lag in range(1, int(min(sizes.max(), 32))):
            hit = np.flatnonzero((anchor[lag:] == anchor[:-lag]) & small[lag:]
                                 & (home[lag:] | home[:-lag]))
            hit = hit[np.bitwise_count(mark[hit] ^ mark[hit + lag]) <= most_bits]
            found_a.append(doc[hit])
            found_b.append(doc[hit + lag])
        for group in np.flatnonzero(sizes > 32):
            own = slice(edges[group], edges[group + 1])
            if home[own].any():
                pairs = np.array(_spanning_links(mark[own], most_bits), dtype=np.int64).reshape(-1, 2)
                found_a.append(doc[own][pairs[:, 0]])
                found_b.append(doc[own][pairs[:, 1]])
        pairs = np.stack([np.concatenate([*found_a, np.zeros(0, np.int64)]),
                          np.concatenate([*found_b, np.zeros(0, np.int64)])])
        pairs = np.unique(np.sort(pairs, axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0].astype(np.int64)),
                                           pa.array(pairs[1].astype(np.int64))], names=["a", "b"])

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, bool)]
        for batch in batches:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64),
                   batch.column(2).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)]
            rows = [np.concatenate(pair) for pair in zip(held, new)]
            if not len(rows[0]):
                continue
            cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last anchor may go on
            if cut:
                yield links(*(column[:cut] for column in rows))
            held = [column[cut:] for column in rows]
        if len(held[0]):
            yield links(*held)

    return run


def near_links(marks: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links between distinct fingerprints at most ``most_bits`` (3 or fewer)
    apart, enough to connect all that are.

    ``marks`` has mark and doc (a bigint that names it).  Returns a and b.
    """
    if most_bits > 3:
        raise ValueError("anchors cover distances up to 3 bits")

    @returns_memory
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            row, anchor, home = anchors(mark.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(mark[row]), pa.array(doc[row]), pa.array(home)],
                names=["anchor", "mark", "doc", "home"])

    return (
        marks.select("mark", "doc")
        .mapInArrow(spread, "anchor bigint, mark bigint, doc bigint, home boolean")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare(most_bits), "a bigint, b bigint")
    )


def near_groups(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``most_bits`` apart.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Null, empty and wordless texts share fingerprint zero.  Equal fingerprints
    are compared once, however many documents have them.  Returns doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    reachable over links; it is null only if no linked row has a doc_id.
    """
    kind = docs.schema["doc_id"].dataType
    if not isinstance(kind, T.IntegralType):
        raise TypeError("doc_id must be an integer")
    marks = materialize(fingerprint_texts(docs))
    distinct = marks.where("doc_id is not null").groupBy("mark").agg(
        F.min("doc_id").cast("bigint").alias("doc"))
    roots = connected_components(near_links(distinct, most_bits))
    named = distinct.join(roots, F.col("doc") == F.col("node"), "left").select(
        "mark", F.coalesce("root", "doc").cast(kind).alias("component_id"))
    return marks.join(named, "mark", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The document with the smallest doc_id stays.  Rows that repeat a doc_id
    count as copies too; rows without doc_id have no group and stay.
    """
    groups = materialize(near_groups(docs, most_bits).select("doc_id", "component_id"))
    named = groups.where("doc_id is not null")
    kept = named.where("doc_id = component_id").select("doc_id").distinct()
    found = docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
    if named.count() > named.distinct().count():
        found = found.dropDuplicates(["doc_id"])
    return found.unionByName(docs.where("doc_id is null"))

"""Removal of long passages that repeat earlier text, across all documents.

A byte goes if it lies in a string of LENGTH bytes that also starts earlier, in
a document of smaller doc_id or further up in its own.  Finding all such
strings takes two steps.

*Anchors.*  Each string of LENGTH bytes has an anchor, the GRAM-byte piece with
the smallest hash in it, so equal strings have equal anchors.  Neighbouring
strings mostly share theirs; such a run, a *cell* of some dozens of strings, is
compared as a whole.  A cell whose bytes equal an earlier cell's repeats in
full.  Only the first of equal cells goes on, so a passage with very many
copies costs no more than one with two.

*Suffix order.*  First cells that share an anchor but differ elsewhere, mostly
at the ends of repeated passages, are compared string by string: their
positions are put in suffix order, and the previous and next smaller text
positions there give each one's longest earlier match (the longest previous
factor).  Where it reaches LENGTH bytes the string repeats.

*Crowded anchors.*  A passage that very many documents share has different
neighbours in each, so its edges give one anchor very many different cells.
No single task gets them all: cells seen to share an anchor are spread by
their content, and those of an anchor with more than MOST_CELLS are taken apart
into strings, which are spread and compared by the hash of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from paygrid.llm.texts import Chunk, chunks, mix
from paygrid.llm.workers import returns_memory
from paygrid.session import materialize

LENGTH = 100
GRAM = 32
# Bytes of cells that are put in suffix order at once.
SORTED_BYTES = 1 << 20
# Different cells of one anchor that are put in suffix order together.
MOST_CELLS = 1000


def cells(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first string and number of strings per cell."""
    none = np.zeros(0, np.int64)
    sizes = np.diff(chunk.offsets)
    strings = np.maximum(sizes - LENGTH + 1, 0)
    if not strings.any():
        return none.view(np.uint64), none.view(np.uint64), none, none
    grams = np.arange(len(chunk.data) - GRAM + 1)
    best = chunk.hashes(grams, grams + GRAM)
    where = grams.astype(np.int32)
    reach = LENGTH - GRAM + 1
    steps = [1 << k for k in range(reach.bit_length() - 1)]
    for step in [*steps, reach - (1 << len(steps))]:
        if step:  # the smaller of two neighbouring windows, the left if equal
            later = best[step:] < best[:-step]
            where = np.where(later, where[step:], where[:-step])
            best = np.where(later, best[step:], best[:-step])
    offsets = np.concatenate([[0], np.cumsum(strings)])
    starts = np.arange(offsets[-1]) + np.repeat(chunk.offsets[:-1] - offsets[:-1], strings)
    anchor = where[starts]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1])
                                           | (starts[1:] != starts[:-1] + 1)]))
    widths = np.diff(np.append(first, len(starts)))
    starts = starts[first]
    return best[starts], chunk.hashes(starts, starts + widths + LENGTH - 1), starts, widths


def first_and_known(content: np.ndarray, doc: np.ndarray, start: np.ndarray,
                    width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first of each set of equal cells, and where the others form runs.

    Returns the first cells, the cells that begin a run of repeats, and the
    runs' widths.  Cells at one place, from rows that share a doc_id, are the
    same cell and do not repeat each other.
    """
    order = np.lexsort((start, doc, content))
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = content[order[1:]] != content[order[:-1]]
    first = order[opens]
    model = first[np.cumsum(opens) - 1]
    known = np.zeros(len(order), dtype=bool)
    known[order] = (doc[order] != doc[model]) | (start[order] != start[model])
    # Adjacent known cells of a document form one run.
    at = np.flatnonzero(known)
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (doc[at[1:]] != doc[at[:-1]]) | (start[at[1:]] != start[at[:-1]] + width[at[:-1]])
    totals = np.add.reduceat(width[at], np.flatnonzero(begins)) if len(at) else width[:0]
    return np.sort(first), at[begins], totals


@returns_memory
def _spread_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of all documents; those repeated within a batch become known runs.

    Of different cells that share an anchor within a batch, two stay with it to
    tell other batches.  The rest need no telling: they are keyed by anchor and
    content together, and carry the anchor in place of the content.
    """
    for batch in batches:
        parts = []
        ids = batch.column(0).to_numpy()
        for chunk in chunks(batch.column(1)):
            anchor, content, start, width = cells(chunk)
            owner = np.searchsorted(chunk.offsets, start, side="right") - 1
            parts.append((anchor, content, ids[chunk.first + owner], start - chunk.offsets[owner], width))
        if not parts:
            continue
        anchor, content, doc, start, width = (np.concatenate(column) for column in zip(*parts))
        new, runs, totals = first_and_known(content, doc, start, width)
        place = start[new] << 32 | width[new] << 1
        key, value = anchor[new], content[new]
        order = np.lexsort((value, key))
        same = key[order[1:]] == key[order[:-1]]
        apart = order[1:-1][same[1:] & same[:-1]]
        place[apart] |= APART
        key[apart], value[apart] = mix(key[apart] ^ mix(value[apart])), key[apart]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([key, mix(doc[runs].view(np.uint64))]).view(np.int64)),
            pa.array(np.concatenate([value, content[runs]]).view(np.int64)),
            pa.array(np.concatenate([doc[new], doc[runs]])),
            pa.array(np.concatenate([place, start[runs] << 32 | totals << 1 | 1])),
        ], names=["anchor", "content", "doc_id", "place"])


# ``place`` packs a cell's first string, its number of strings and whether it is
# known to repeat; millions of such rows are shuffled, so they are kept short.
# It is negative if the cell is keyed apart from its anchor.
CELL = "anchor bigint, content bigint, doc_id bigint, place bigint"
APART = np.int64(-1 << 63)


def _sifted_cells(docs: DataFrame) -> DataFrame:
    """Repeated cells, and first cells whose anchor has other contents too."""
    found = docs.select("doc_id", "text").mapInArrow(_spread_cells, CELL)
    anchor = Window.partitionBy("anchor").orderBy("content", "doc_id", "place").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    equal = Window.partitionBy("anchor", "content").orderBy("doc_id", "place")
    return (
        found.withColumn("least", F.min("content").over(anchor)).withColumn("most", F.max("content").over(anchor))
        # Cells at one place, from rows that share a doc_id, have the same rank.
        .withColumn("repeats", (F.col("place") % 2 == 1) | (F.rank().over(equal) > 1))
        .where("repeats or least != most or place < 0")
        .select(F.when(F.col("place") < 0, F.col("content")).otherwise(F.col("anchor")).alias("anchor"), "doc_id",
                F.shiftright("place", 32).bitwiseAND((1 << 31) - 1).cast("int").alias("start"),
                F.shiftright("place", 1).bitwiseAND((1 << 31) - 1).cast("int").alias("width"), "repeats")
    )


# What is compared: cells by their bytes, and strings of crowded anchors (no
# bytes) by their hash, which is their anchor here.  ``run`` is the width of a run
# that is already known to repeat, else 0.
PIECE = "anchor bigint, doc_id bigint, start int, run int, content binary"


@returns_memory
def _cut_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed cell, or the strings of one with a crowded anchor."""
    def pieces(anchor, doc, start, run, content):
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(run.astype(np.int32)),
             content], names=["anchor", "doc_id", "start", "run", "content"])

    for batch in batches:
        lists = batch.column(2)
        cell = lists.flatten()
        sizes = np.diff(lists.offsets.to_numpy())
        anchor, start, width = (cell.field(k).to_numpy() for k in range(3))
        crowded = cell.field(3).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(batch)), sizes)
        doc = batch.column(0).to_numpy()[owner]
        texts = [text.as_py() for text in batch.column(1).cast(pa.large_string()).cast(pa.large_binary())]

        def cut(part):
            return [texts[o][s: s + w + LENGTH - 1]
                    for o, s, w in zip(owner[part].tolist(), start[part].tolist(), width[part].tolist())]

        whole, split = np.flatnonzero(~crowded), np.flatnonzero(crowded)
        for first in range(0, len(whole), 50_000):
            part = whole[first: first + 50_000]
            yield pieces(anchor[part], doc[part], start[part], np.zeros(len(part)), pa.array(cut(part), pa.binary()))
        for first in range(0, len(split), 10_000):
            part = split[first: first + 10_000]
            data = np.frombuffer(b"".join(cut(part)), dtype=np.uint8)
            widths = width[part].astype(np.int64)
            at = np.arange(widths.sum())
            inside = at - np.repeat(np.cumsum(widths) - widths, widths)
            at += np.repeat(np.arange(len(part)) * (LENGTH - 1), widths)
            strings = Chunk(0, data, np.array([0, len(data)])).hashes(at, at + LENGTH)
            docs, starts = np.repeat(doc[part], widths), np.repeat(start[part], widths) + inside
            new, runs, totals = first_and_known(strings, docs, starts, np.ones(len(at), np.int64))
            both = np.concatenate([new, runs])
            yield pieces(np.concatenate([strings[new], mix(docs[runs].view(np.uint64))]).view(np.int64),
                         docs[both], starts[both], np.concatenate([np.zeros(len(new)), totals]),
                         pa.nulls(len(both), pa.binary()))


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every position by the ``length`` bytes that follow it.

    Ranks of 7-byte pieces are doubled until they cover the length; equal
    strings have equal ranks.  ``data`` must go on for ``length`` bytes after
    the last position that is of interest.
    """
    padded = np.concatenate([data, np.zeros(length + 7, np.uint8)]).astype(np.uint64)
    covered = min(7, length)
    key = np.zeros(len(data) + length, dtype=np.uint64)
    for step in range(covered):
        key = key << np.uint64(8) | padded[step: step + len(key)]
    ranks = np.unique(key, return_inverse=True)[1].astype(np.uint64)
    while covered < length:
        step = min(covered, length - covered)
        key = ranks[: len(ranks) - step] * np.uint64(len(ranks) + 1) + ranks[step:]
        ranks = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        covered += step
    return ranks[: len(data)].astype(np.int64)


def earlier_matches(ranks: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each suffix has an earlier match of full length.

    The longest previous factor of a suffix is its longest common prefix with
    the nearest neighbour, up or down the suffix order, whose text position is
    smaller.  It has full length exactly if a smaller position is found before
    the rank changes, so running minima within equal ranks decide it.
    """
    suffixes = np.lexsort((order, ranks))
    rank, position = ranks[suffixes], order[suffixes]
    span = np.int64(position.max() + 2) if len(position) else np.int64(1)
    down = np.minimum.accumulate(position - rank * span)  # a new rank starts lower
    up = np.minimum.accumulate((position + rank * span)[::-1])[::-1]
    found = np.zeros(len(ranks), dtype=bool)
    found[suffixes] = (down < position - rank * span) | (up < position + rank * span)
    return found


@returns_memory
def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that also start earlier; rows sorted by anchor and position."""
    anchors, docs, starts, contents, held = [], [], [], [], 0
    last = None
    opened = (None, 0, 0)  # hash and first place of the latest string

    def found_runs(doc, start, width):
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(width.astype(np.int32))],
            names=["doc_id", "start", "width"])

    def sort():
        """Compare the gathered cells, which are all those of their anchors."""
        data = np.frombuffer(b"".join(contents), dtype=np.uint8)
        sizes = np.array([len(c) for c in contents], dtype=np.int64)
        begins = np.cumsum(sizes) - sizes
        widths = sizes - LENGTH + 1
        cell = np.repeat(np.arange(len(sizes)), widths)
        inside = np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths, widths)
        at = begins[cell] + inside
        doc, start = np.array(docs)[cell], np.array(starts, dtype=np.int64)[cell] + inside
        position = np.empty(len(at), dtype=np.int64)
        by_place = np.lexsort((start, doc))
        changes = (np.diff(doc[by_place]) != 0) | (np.diff(start[by_place]) != 0)
        position[by_place] = np.concatenate([[0], np.cumsum(changes)])
        hits = np.flatnonzero(earlier_matches(suffix_ranks(data, LENGTH)[at], position))
        first = np.ones(len(hits), dtype=bool)
        first[1:] = (cell[hits[1:]] != cell[hits[:-1]]) | (hits[1:] != hits[:-1] + 1)
        runs = np.flatnonzero(first)
        return found_runs(doc[hits[runs]], start[hits[runs]], np.diff(np.append(runs, len(hits))))

    for batch in batches:
        whole = batch.column(4).is_valid()
        strings = batch.filter(pc.invert(whole))
        if len(strings):
            string, doc, start, run = (strings.column(k).to_numpy() for k in range(4))
            opens = np.append(True, string[1:] != string[:-1])
            first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
            first_doc, first_start = doc[first], start[first]
            if opened[0] == string[0]:
                first_doc[first == 0], first_start[first == 0] = opened[1:]
            opened = string[-1], first_doc[-1], first_start[-1]
            hits = (run > 0) | (doc != first_doc) | (start != first_start)
            yield found_runs(doc[hits], start[hits], np.maximum(run[hits], 1))
        cells = batch.filter(whole)
        for anchor, doc, start, content in zip(*(cells.column(k).to_pylist() for k in (0, 1, 2, 4))):
            if last == (anchor, doc, start):  # from another row with this doc_id
                continue
            last = anchor, doc, start
            if held >= SORTED_BYTES and anchor != anchors[-1]:
                yield sort()
                anchors, docs, starts, contents, held = [], [], [], [], 0
            anchors.append(anchor)
            docs.append(doc)
            starts.append(start)
            contents.append(content)
            held += len(content)
    if contents:
        yield sort()


def _pieces(known: DataFrame, contested: DataFrame) -> DataFrame:
    """What is left to compare, keyed so that no anchor has many rows."""
    crowded = contested.groupBy("anchor").count().where(F.col("count") > MOST_CELLS).select(
        "anchor", F.lit(True).alias("crowded"))
    # One row for over MOST_CELLS cells: small enough for every task, so that no task gets all cells of an anchor.
    listed = contested.join(F.broadcast(crowded), "anchor", "left").groupBy("doc_id").agg(F.collect_set(
        F.struct("anchor", "start", "width", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("cells"))
    return known.join(listed, "doc_id").select("doc_id", "text", "cells").mapInArrow(_cut_cells, PIECE)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of strings that also start earlier: doc_id, and start and width.

    The bytes from start to start + width + LENGTH - 1 repeat earlier text.
    """
    known = docs.where("doc_id is not null and octet_length(text) >= " + str(LENGTH)).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sifted = materialize(_sifted_cells(known))
    compared = (
        _pieces(known, sifted.where("not repeats"))
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_compare_cells, "doc_id bigint, start int, width int")
    )
    return sifted.where("repeats").select("doc_id", "start", "width").unionByName(compared)


def _with_runs(docs: DataFrame) -> DataFrame:
    """Each row with the list of its repeated runs (null if it has none)."""
    runs = repeated_runs(docs).groupBy(F.col("doc_id").alias("found")).agg(
        F.collect_list(F.struct("start", "width")).alias("runs"))
    return docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("bigint").alias("doc"), "text").join(
        runs, F.col("doc") == F.col("found"), "left")


def _keep(text: bytes, runs: list | None) -> tuple[bytes, int]:
    """A text without its repeated bytes, and the number of removed stretches."""
    if not runs:
        return text, 0
    merged: list[list[int]] = []
    for start, end in sorted((r["start"], r["start"] + r["width"] + LENGTH - 1) for r in runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    edges = [0, *(edge for run in merged for edge in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(merged)


def measure_repeats(docs: DataFrame) -> DataFrame:
    """What the removal does to each document.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    A null text counts as empty.  A repeated doc_id must come with the same
    text; such rows do not repeat each other.  Rows without doc_id stay whole.
    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column(1).cast(pa.large_string()).cast(pa.large_binary())
            for text, runs in zip(texts, batch.column(2)):
                text = text.as_py() or b""
                kept, spans = _keep(text, runs.as_py())
                rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_runs(docs.select("doc_id", "text")).select("row.doc_id", "text", "runs").mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages taken out of their texts.

    All other columns stay as they are; ``n_chars``, if there is one, is brought
    up to date.  Characters cut in part are dropped.  Documents of which nothing
    is left go; documents that were empty before stay.
    """
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).cast(pa.large_binary())
            kept = [None if text.as_py() is None else _keep(text.as_py(), runs.as_py())[0].decode(errors="ignore")
                    for text, runs in zip(texts, batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(kept, pa.string())],
                                             names=["row", "text", "kept"])

    found = _with_runs(docs)
    schema = T.StructType([found.schema["row"], found.schema["text"], T.StructField("kept", T.StringType())])
    cleaned = found.select("row", "text", "runs").mapInArrow(run, schema).where(
        "kept is null or kept != '' or text = ''")
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("bigint")}
    return cleaned.select(*[new.get(name, F.col("row")[name]).cast(docs.schema[name].dataType).alias(name)
                            for name in docs.columns])

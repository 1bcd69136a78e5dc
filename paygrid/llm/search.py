"""Ranked lexical search with an index stratified by document length.

A document's score depends on its length only through one whole number, its
*normaliser*.  Documents of equal normaliser form a stratum, whose postings are
ordered by term and by how often the term occurs.  So the impact of a term is
computed once for all documents of a stratum that hold it equally often, and
the highest impacts bound what any document of the stratum can score.  A search
visits the strata with the highest bounds first and leaves out those that
cannot reach the best scores found so far.

The index is a table with one row per stratum of each run of documents, so it
is built and searched where the documents are; only term counts of the
questions and the best documents of each task are exchanged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.texts import chunks
from paygrid.llm.workers import returns_memory
from paygrid.operators.keys import assign_ids
from paygrid.operators.ranking import top_k_per_group
from paygrid.session import materialize

# How quickly further occurrences of a term count less, and how much length counts.
SATURATION, LENGTH_SHARE = 12, 25

# Terms are runs of ASCII letters, digits and non-ASCII characters.
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = False

# Postings gathered before a run of documents is written as strata.
RUN_POSTINGS = 1_000_000
# Questions searched together, and cells of one document-by-term block.
MOST_QUESTIONS, MOST_CELLS = 500, 2_000_000

_NO_ID = np.iinfo(np.int64).max
INDEX = "m bigint, ids binary, terms binary, tfs binary, ends binary, places binary"


@dataclass
class Index:
    """Strata of all documents, and the counts that weights are made of."""

    strata: DataFrame
    documents: int
    terms: int


@returns_memory
def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with a term, and their terms, of each batch."""
    for batch in batches:
        counts = [np.diff(chunk.word_offsets) for chunk in chunks(batch.column(0), separators=_BREAKS)]
        found = np.concatenate([*counts, np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_pydict({"documents": [int((found > 0).sum())], "terms": [int(found.sum())]})


def build_index(docs: DataFrame) -> Index:
    """Index every whole text of ``docs`` (doc_id, text); other columns are ignored.

    Null texts and texts without a term are not found by any search.  Repeated
    rows are documents of their own.  Terms are told apart by 64-bit hashes.
    """
    total = docs.select("text").mapInArrow(_lengths, "documents bigint, terms bigint").agg(
        F.sum("documents"), F.sum("terms")).first()
    documents, terms = total[0] or 0, total[1] or 0
    most_postings = RUN_POSTINGS

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            for chunk in chunks(batch.column(1), lower=True, separators=_BREAKS):
                owners, words = chunk.owners(chunk.word_offsets), chunk.word_hashes
                order = np.lexsort((words, owners))
                owners, words = owners[order], words[order]
                first = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (words[1:] != words[:-1]))
                                       [: len(words)])
                held.append((ids[chunk.first: chunk.first + len(chunk)], np.diff(chunk.word_offsets),
                             owners[first], words[first], np.diff(np.append(first, len(words)))))
                size += len(first)
                if size >= most_postings:
                    yield from _strata(held, documents, terms)
                    held, size = [], 0
        yield from _strata(held, documents, terms)

    return Index(materialize(docs.select("doc_id", "text").mapInArrow(run, INDEX)), documents, terms)


def _strata(held: list, documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    """Index rows of the documents gathered so far, one per normaliser."""
    if not sum(len(part[3]) for part in held):
        return
    ids, lengths = (np.concatenate([part[i] for part in held]) for i in (0, 1))
    firsts = np.cumsum([0, *(len(part[0]) for part in held)])
    owners = np.concatenate([part[2] + first for part, first in zip(held, firsts)])
    words, tfs = (np.concatenate([part[i] for part in held]) for i in (3, 4))
    distinct, back = np.unique(lengths, return_inverse=True)
    norms = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // terms for n in distinct.tolist()])[back]
    by_norm = np.argsort(norms, kind="stable")
    place = np.empty_like(by_norm)
    place[by_norm] = np.arange(len(by_norm))
    strata, starts = np.unique(norms[by_norm], return_index=True)
    starts = np.append(starts, len(ids))
    own = np.searchsorted(starts, place[owners], side="right") - 1
    order = np.lexsort((tfs, words, own))
    own, words, tfs, places = own[order], words[order], tfs[order], place[owners[order]]
    bounds = np.searchsorted(own, np.arange(len(strata) + 1))
    for i, m in enumerate(strata.tolist()):
        at = slice(bounds[i], bounds[i + 1])
        w, t = words[at], tfs[at]
        if not len(w):
            continue
        last = np.flatnonzero(np.append((w[1:] != w[:-1]) | (t[1:] != t[:-1]), True))
        columns = (ids[by_norm[starts[i]: starts[i + 1]]], w[last], t[last].astype(np.int32),
                   (last + 1).astype(np.int32), (places[at] - starts[i]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array([m]), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
            names=["m", "ids", "terms", "tfs", "ends", "places"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    kinds = (np.int64, np.uint64, np.int32, np.int32, np.int32)
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column(0)[i].as_py(), *(
                np.frombuffer(batch.column(k + 1)[i].as_buffer(), kind) for k, kind in enumerate(kinds))


def _known(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` are in the sorted vocabulary, and where there."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    found = np.flatnonzero(vocabulary[at] == terms)
    return found, at[found]


def _document_counts(index: Index, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each term of a sorted vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), dtype=np.int64)
        for _, _, terms, _, ends, _ in _rows(batches):
            found, at = _known(vocabulary, terms)
            np.add.at(counts, at, np.diff(ends, prepend=0)[found])
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["term", "count"])

    out = np.zeros(len(vocabulary), dtype=np.int64)
    for term, count in index.strata.mapInArrow(run, "term bigint, count bigint").groupBy("term").sum("count").collect():
        out[term] = count
    return out


def _weights(questions: list[str], index: Index) -> tuple[np.ndarray, np.ndarray]:
    """The questions' vocabulary, and the weight of each term in each question."""
    found = [Counter() for _ in questions]
    for chunk in chunks(pa.array(questions, pa.large_string()), lower=True, separators=_BREAKS):
        for i in range(len(chunk)):
            found[chunk.first + i].update(chunk.word_hashes[chunk.word_offsets[i]: chunk.word_offsets[i + 1]].tolist())
    vocabulary = np.array(sorted({term for own in found for term in own}), dtype=np.uint64)
    weights = np.zeros((len(questions), len(vocabulary)))
    if len(vocabulary) and index.documents:
        rarity = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * count + 1)))
                           for count in _document_counts(index, vocabulary).tolist()])
        for row, own in zip(weights, found):
            at = np.searchsorted(vocabulary, np.array(list(own), dtype=np.uint64))
            row[at] = rarity[at] * np.array(list(own.values()), dtype=np.int64)
    return vocabulary, weights


class _Best:
    """The best ``k`` documents of every question, as far as they are known.

    Scores are whole numbers held as doubles, exact below 2**53.
    """

    def __init__(self, questions: int, k: int):
        self.k, self.scores = k, np.zeros((questions, k))
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def least(self) -> np.ndarray:
        """What a document must score to be listed."""
        return np.maximum(self.scores.min(axis=1), 1)

    def add(self, questions: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        seen = np.concatenate([self.scores[questions], scores], axis=1)
        self.scores[questions] = np.partition(seen, seen.shape[1] - self.k, axis=1)[:, -self.k:]
        rows, columns = np.nonzero(scores >= self.least()[questions][:, None])
        self.found.append((questions[rows], scores[rows, columns], ids[columns]))
        self.size += len(rows)
        if self.size > 1_000_000:
            self.found = [self.listed()]
            self.size = len(self.found[0][0])

    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Question, score and id of the best documents; equal scores by id."""
        if not self.found:
            return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        questions, scores, ids = (np.concatenate(part) for part in zip(*self.found))
        order = np.lexsort((ids, -scores, questions))
        questions = questions[order]
        nth = np.arange(len(order)) - np.searchsorted(questions, questions)
        order = order[nth < self.k]
        return questions[nth < self.k], scores[order], ids[order]


def _search_strata(rows: list[tuple], weights: np.ndarray, best: _Best, most_cells: int) -> None:
    """Visit strata by falling bound, each with the questions it may answer."""
    bounds = np.empty((len(rows), len(weights)))
    for i, (_, terms, impacts, _, _, _) in enumerate(rows):
        last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True))  # the highest count of each term
        bounds[i] = weights[:, terms[last]] @ impacts[last]
    for i in np.argsort(-bounds.sum(axis=1), kind="stable"):
        ids, terms, impacts, sizes, places, _ = rows[i]
        columns, at = np.unique(terms, return_inverse=True)
        at, values = np.repeat(at, sizes), np.repeat(impacts, sizes)
        step = max(most_cells // len(columns), 1)
        for first in range(0, len(ids), step):
            asked = np.flatnonzero(bounds[i] >= best.least())
            if not len(asked):
                break
            inside = (places >= first) & (places < first + step)
            block = np.zeros((len(columns), min(step, len(ids) - first)))
            block[at[inside], places[inside] - first] = values[inside]
            best.add(asked, weights[np.ix_(asked, columns)] @ block, ids[first: first + step])


def _relevant(row: tuple, vocabulary: np.ndarray) -> tuple | None:
    """What a stratum holds of the vocabulary, with the impact of each count."""
    m, ids, terms, tfs, ends, places = row
    found, at = _known(vocabulary, terms)
    if not len(found):
        return None
    starts = np.append(0, ends[:-1])[found]
    sizes = ends[found] - starts
    picks = np.arange(sizes.sum()) + np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes)
    tf = tfs[found].astype(np.int64)
    impacts = (1_000_000_000 * tf) // (1000 * tf + SATURATION * m)
    return ids, at, impacts.astype(float), sizes, places[picks], len(picks)


def search(index: Index, questions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for the text of every row of ``questions``.

    Returns the questions' columns with rank (from 1), doc_id and score; equal
    scores are ranked by doc_id, rows without one last.  Only documents that
    score above 0 are listed, so a null or empty question gives no rows.
    Questions are numbered and searched in blocks of bounded size.
    """
    numbered = materialize(assign_ids(questions, [F.xxhash64("text"), "text"], 0, out="question"))
    count = numbered.count()
    found = [_search_block(index, numbered.where(F.col("question").between(first, first + MOST_QUESTIONS - 1)), k)
             for first in range(1, count + 1, MOST_QUESTIONS)]
    if not found:
        found = [index.strata.sparkSession.createDataFrame([], "question bigint, doc_id bigint, score bigint")]
    best = top_k_per_group(
        reduce(DataFrame.unionByName, found), ["question"], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()],
        k, rank_col="rank", split_by="doc_id")
    return numbered.withColumnsRenamed({c: f"_{c}" for c in ("rank", "doc_id", "score") if c in questions.columns}).join(
        best, "question").drop("question")


def _search_block(index: Index, block: DataFrame, k: int) -> DataFrame:
    asked = block.select("question", F.coalesce("text", F.lit("")).alias("text")).collect()
    numbers = np.array([row["question"] for row in asked])
    vocabulary, weights = _weights([row["text"] for row in asked], index)
    most_postings, most_cells = RUN_POSTINGS, MOST_CELLS

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, size = _Best(len(numbers), k), [], 0
        for row in _rows(batches) if len(vocabulary) else ():
            kept = _relevant(row, vocabulary)
            if kept:
                held.append(kept)
                size += kept[-1]
            if size >= most_postings:
                _search_strata(held, weights, best, most_cells)
                held, size = [], 0
        _search_strata(held, weights, best, most_cells)
        rows, scores, ids = best.listed()
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers[rows]), pa.array(ids, mask=ids == _NO_ID), pa.array(scores.astype(np.int64))],
            names=["question", "doc_id", "score"])

    return index.strata.mapInArrow(run, "question bigint, doc_id bigint, score bigint")

"""Best-fit packing of tokenized documents into sequences of fixed capacity.

A packing depends only on how many pieces of each length there are, so it is
planned on that histogram (at most one entry per length, whatever the corpus
size) and then applied to all pieces in parallel.

The plan matches large pieces first: of pieces above a third of the capacity at
most two fit into a sequence, and each is paired with the largest one that
still fits beside it.  Smaller pieces then go, longest first, into the tightest
gap that holds them; new sequences are opened only when no gap does.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from paygrid.llm.workers import in_slices, returns_memory
from paygrid.session import materialize

REMEMBERED = 500_000  # words whose ids a worker keeps between batches
TEXTS_AT_ONCE = 500  # texts whose pieces a worker holds before it hands them on

# What the tokenizer merges on its own: contractions, letters, single digits
# and runs of symbols.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}\x02]+"
# Printable ASCII and precomposed Latin letters, which normalization only lowers.
LATIN = r"[\x21-\x7e\u00c0-\u024f]+"


def _byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds:
    """Token ids of texts, word by word.

    The tokenizer drops white space and merges within words only, so the ids of
    a text are those of its words in turn; each word is encoded once while it
    is remembered.  Latin words are merged together in one call per text, with
    byte 1 as the mark of a word's end and byte 2 between words; all others go
    through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        symbols, ranks = _byte_symbols(), {}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            core = token.removesuffix("</w>")
            ranks[bytes(symbols[c] for c in core) + b"\x01" * (core != token)] = number
        self.gap = ranks[b"\x02"]
        self.merges = tiktoken.Encoding("words", pat_str=r"\x02|[^\x01\x02]*\x01",
                                        mergeable_ranks=ranks, special_tokens={})
        self.pre_tokens, self.latin = regex.compile(PRE_TOKENS), regex.compile(LATIN)

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        words, known = text.split(), self.known
        new = {word for word in words if word not in known}
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = set(words)
            self._learn(new)
        return b"".join([known[word] for word in words])

    def _learn(self, new: set[bytes]) -> None:
        latin, others = [], []
        for word in new:
            text = word.decode()
            plain = self.latin.fullmatch(text) and not any(s in text for s in self.special)
            (latin if plain else others).append((word, text))
        if latin:
            marked = self.pre_tokens.sub("\\g<0>\x01", "\x02".join(text for _, text in latin).lower())
            ids = self.merges.encode_to_numpy(marked + "\x02").astype("<u4")
            ends = np.flatnonzero(ids == self.gap).tolist()
            packed = ids.tobytes()
            for (word, _), start, end in zip(latin, [-1, *ends], ends):
                self.known[word] = packed[4 * start + 4: 4 * end]
        if others:
            encoded = self.tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False)
            for (word, _), found in zip(others, encoded):
                self.known[word] = np.array(found.ids, dtype="<u4").tobytes()


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int,
               keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, close each with ``end_id`` and cut the longer ones.

    Adds ``task`` and ``turn``: the turn-th piece of its length in that task,
    which numbers equal pieces without sorting them.  ``ids`` holds the piece's
    tokens as little-endian unsigned 32-bit numbers, or null if not kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = WordIds(tokenizer_file), TaskContext.get().partitionId()
        turns = np.zeros(capacity + 1, dtype=np.int64)
        for batch in in_slices(batches, TEXTS_AT_ONCE):
            rows, found, kept = [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.large_string()).cast(pa.large_binary())):
                ids = words.encode(text.as_py() or b"") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start: 4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append(row)
                    kept.append(part if keep_ids else None)
                    found.append((piece, start, length, zlib.crc32(part), task, turns[length]))
                    turns[length] += 1
            columns = np.array(found, dtype=np.int64).reshape(-1, 6).T
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *(pa.array(column).cast(kind) for column, kind in zip(columns, kinds)),
                 pa.array(kept, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "turn", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
             "task int, turn bigint, ids binary")


@dataclass
class Run:
    """Consecutive sequences that are filled alike."""

    first: int
    count: int
    filled: int


class Plan:
    """Where the pieces of each length go, by their number within the length.

    ``steps[length]`` lists (first piece, first sequence, pieces per sequence,
    offset): from that piece on, each sequence takes so many of them at that
    offset.
    """

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.steps: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in histogram}
        self.placed = dict.fromkeys(histogram, 0)
        self.gaps: dict[int, list[Run]] = {}
        large = {n: c for n, c in histogram.items() if 3 * n > capacity and c}
        self._match_large(large)
        for length in sorted((n for n in histogram if 3 * n <= capacity), reverse=True):
            self._fill(length, histogram[length])

    def _put(self, length: int, run: Run, each: int) -> None:
        """Place ``each`` pieces of a length into every sequence of a run."""
        self.steps[length].append((self.placed[length], run.first, each, run.filled))
        self.placed[length] += each * run.count

    def _open(self, run: Run) -> None:
        gap = self.capacity - run.filled
        if gap and run.count:
            self.gaps.setdefault(gap, []).append(run)

    def _new(self, count: int) -> Run:
        run = Run(self.sequences, count, 0)
        self.sequences += count
        return run

    def _match_large(self, left: dict[int, int]) -> None:
        lengths = sorted(left)
        while lengths:
            longest = lengths[-1]
            fits = int(np.searchsorted(lengths, self.capacity - longest, side="right"))
            partner = lengths[fits - 1] if fits else 0
            if partner == longest:
                count, odd = divmod(left[longest], 2)
                run = self._new(count)
                if count:
                    self._put(longest, run, 2)
                    self._open(Run(run.first, count, 2 * longest))
                left[longest] = odd
                if odd:
                    partner = lengths[fits - 2] if fits > 1 else 0
            if left[longest]:
                count = min(left[longest], left[partner]) if partner else left[longest]
                run = self._new(count)
                self._put(longest, run, 1)
                left[longest] -= count
                run = Run(run.first, count, longest)
                if partner:
                    self._put(partner, run, 1)
                    left[partner] -= count
                    run = Run(run.first, count, longest + partner)
                self._open(run)
            lengths = [n for n in lengths if left[n]]

    def _fill(self, length: int, left: int) -> None:
        heap = [gap for gap in self.gaps if gap >= length]
        heapq.heapify(heap)
        while left:
            if not heap:
                each = self.capacity // length
                count, rest = divmod(left, each)
                for many, own in ((count, each), (1 if rest else 0, rest)):
                    if many:
                        run = self._new(many)
                        self._put(length, run, own)
                        self._open(Run(run.first, many, own * length))
                return
            gap = heapq.heappop(heap)
            each = gap // length
            runs = self.gaps.pop(gap)
            while runs and left:
                run = runs.pop()
                whole = min(run.count, left // each)
                if whole:
                    self._put(length, Run(run.first, whole, run.filled), each)
                    self._open(Run(run.first, whole, run.filled + each * length))
                    left -= whole * each
                    run = Run(run.first + whole, run.count - whole, run.filled)
                if run.count and left:  # fewer are left than one sequence takes
                    self._put(length, Run(run.first, 1, run.filled), left)
                    self._open(Run(run.first, 1, run.filled + left * length))
                    run = Run(run.first + 1, run.count - 1, run.filled)
                    left = 0
                if run.count:
                    runs.append(run)
            if runs:
                self.gaps.setdefault(gap, []).extend(runs)

    def arrays(self) -> dict[int, np.ndarray]:
        return {n: np.array(steps, dtype=np.int64) for n, steps in self.steps.items() if steps}


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096,
         keep_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences as the matching finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is a document of one token, the end.  Documents longer than a
    sequence are cut into full pieces and a rest.  Returns one row per piece:
    doc_id, piece, start, length, ids_crc32, sequence_id and offset; the pieces
    of a sequence lie side by side from offset 0.  With ``keep_ids``, a last
    column ``ids`` has the tokens themselves (unsigned 32-bit, little-endian).
    """
    pieces = materialize(cut_pieces(docs, tokenizer_file, end_id, capacity, keep_ids))
    counts = materialize(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Plan(histogram, capacity).arrays()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    @returns_memory
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                steps = plan[int(length[rows[0]])]
                own = steps[np.searchsorted(steps[:, 0], number[rows], side="right") - 1]
                past = number[rows] - own[:, 0]
                sequence[rows] = own[:, 1] + past // own[:, 2]
                offset[rows] = own[:, 3] + past % own[:, 2] * length[rows]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset), batch.column(6)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])

    placed = (
        pieces.join(before, ["task", "length"])
        .select("doc_id", "piece", "start", "length", "ids_crc32",
                (F.col("before") + F.col("turn")).alias("number"), "ids")
        .mapInArrow(place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                           "sequence_id bigint, offset bigint, ids binary")
    )
    return placed if keep_ids else placed.drop("ids")

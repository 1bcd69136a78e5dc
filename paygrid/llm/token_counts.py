"""Token counts of whole texts without materialising token ids.

A byte-level tokenizer first cuts a text into pre-tokens (a word with its
leading space, a run of digits, of symbols or of white space) and then merges
each pre-token on its own, so a text's token count is the sum over its distinct
pre-tokens of their frequency times their number of pieces.  Every block of
documents is treated as such a product: the distinct pre-tokens of the block
are counted once with the tokenizer, joined to the frequencies of each
document, and summed.  The join key never leaves the block, so nothing is
shuffled and a frequent pre-token cannot overload a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# The split pattern of byte-level BPE tokenizers.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Most pre-tokens whose piece counts a worker remembers between blocks.
REMEMBERED = 400_000

# Documents whose frequencies are held at once, in characters of text.
BLOCK_CHARS = 4_000_000


class PieceCounts:
    """Piece counts of pre-tokens, each counted once while remembered."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
                                     or r"(?!)")
        self.split = regex.compile(PRE_TOKENS)

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """Pre-token frequencies of a text and its number of special tokens."""
        parts = self.special.split(text)
        found: Counter = Counter()
        for part in parts:
            found.update(self.split.findall(part))
        return found, len(parts) - 1

    def totals(self, texts: list[str]) -> list[int]:
        """Token counts of a block of texts."""
        counted = [self.frequencies(text) for text in texts]
        new = list({piece for found, _ in counted for piece in found if piece not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list({piece for found, _ in counted for piece in found})
        for start in range(0, len(new), 50_000):
            part = new[start: start + 50_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, map(len, encoded)))
        known = self.known
        return [special + sum(n * known[piece] for piece, n in found.items())
                for found, special in counted]


def blocks(texts: list[str]) -> Iterator[list[str]]:
    """Cut a batch of texts into consecutive blocks of bounded length."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty (0 bytes, 0 tokens).  Strings of special tokens inside
    a text count as one token each, as the tokenizer treats them by default.
    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit``
    tokens), one row per input row; repeated rows stay repeated.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounts(tokenizer_file)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            totals = [n for block in blocks(texts) for n in pieces.totals(block)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([len(text.encode()) for text in texts], pa.int64()),
                 pa.array(totals, pa.int64()),
                 pa.array([n > limit for n in totals], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")

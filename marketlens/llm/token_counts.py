"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments at single spaces between visible characters. There the tokenizer's own splitting
always cuts, so a segment's tokens don't depend on its neighbours. The segments' counts are the leaves of a binary
tree of sums. An edit re-encodes the segments that it touches, with enough context on both sides, and updates the
sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_CHARS = 400
#: How the byte-level vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=[!-~]) (?=[!-~])")

TREE = "struct<starts: array<int>, sums: array<array<int>>>"
EDITS = "array<struct<start: int, end: int, replacement: string>>"


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    return tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _count(vocabulary: tiktoken.Encoding, text: str) -> int:
    return len(vocabulary.encode_ordinary(text))


class SegmentTree:
    """Where a text's segments start, and their token counts with all sums of pairs above them."""

    def __init__(self, starts: list[int], sums: list[list[int]]):
        self.starts, self.sums = starts, sums

    @classmethod
    def of(cls, text: str, vocabulary: tiktoken.Encoding) -> SegmentTree:
        starts = [0]
        while cut := _CUT.search(text, starts[-1] + SEGMENT_CHARS):
            starts.append(cut.start())
        level = [_count(vocabulary, text[a:b]) for a, b in zip(starts, [*starts[1:], len(text)])]
        sums = [level]
        while len(level) > 1:
            level = [sum(level[k : k + 2]) for k in range(0, len(level), 2)]
            sums.append(level)
        return cls(starts, sums)

    @property
    def total(self) -> int:
        return self.sums[-1][0]

    def _set(self, leaf: int, count: int) -> None:
        change = count - self.sums[0][leaf]
        for level in self.sums:
            level[leaf] += change
            leaf //= 2

    def replace(self, text: str, start: int, end: int, new: str, vocabulary: tiktoken.Encoding) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many characters were encoded again."""
        n = len(self.starts)
        # A segment's bounds hold while the characters on both sides of them stay.
        first = max(k for k in range(n) if k == 0 or self.starts[k] + 1 < start)
        last = next((k for k in range(first + 1, n) if self.starts[k] - 1 >= end), n)
        left, right = self.starts[first], self.starts[last] if last < n else len(text)
        part = text[left:start] + new + text[end:right]
        self._set(first, _count(vocabulary, part))
        shift = len(new) - (end - start)
        for k in range(first + 1, last):
            self._set(k, 0)
            self.starts[k] = right + shift
        for k in range(last, n):
            self.starts[k] += shift
        return text[:start] + new + text[end:], len(part)


def _trees(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    vocabulary = encoding(path)
    kind = pa.struct([("starts", pa.list_(pa.int32())), ("sums", pa.list_(pa.list_(pa.int32())))])
    for batch in batches:
        trees = [SegmentTree.of(text or "", vocabulary) for text in batch.column("text").to_pylist()]
        columns = [
            pa.array([t.total for t in trees], pa.int64()),
            pa.array([{"starts": t.starts, "sums": t.sums} for t in trees], kind),
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "n_tokens", "tree"])


def _recount(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    vocabulary = encoding(path)
    names = ["doc_id", "n_tokens", "edited_tokens", "edited_chars", "encoded_chars"]
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            tree, text, encoded = SegmentTree(**row["tree"]), row["text"] or "", 0
            for edit in row["edits"] or ():
                end = min(max(edit["end"], 0), len(text))
                start = min(max(edit["start"], 0), end)
                text, n = tree.replace(text, start, end, edit["replacement"] or "", vocabulary)
                encoded += n
            out.append((row["doc_id"], row["n_tokens"], tree.total, len(text), encoded))
        columns = list(zip(*out)) if out else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_token_trees(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` as ``doc_id``, ``text`` and, if present, ``edits``, with ``n_tokens`` and the segment ``tree`` of each text.

    Store the result to count later edits. A null or empty text has no tokens and one empty segment.
    """
    path = _path(vocabulary)
    more = ["edits"] if "edits" in docs.columns else []
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col(text_col).cast("string").alias("text"), *more)
    kinds = "doc_id bigint, text string, " + f"edits {EDITS}, " * len(more) + f"n_tokens bigint, tree {TREE}"
    return texts.mapInArrow(lambda b: _trees(b, path), kinds)


def recount_edited(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts after the ``edits`` of each row of :func:`with_token_trees`, applied in order.

    An edit replaces the characters from ``start`` to ``end`` of the text that the edits before it left; places
    outside the text are moved to its nearest end, and a null replacement is empty. Returns ``doc_id``, ``n_tokens``
    (before), ``edited_tokens``, ``edited_chars`` and ``encoded_chars``, the number of characters that were encoded again.
    """
    path = _path(vocabulary)
    kinds = "doc_id bigint, n_tokens bigint, edited_tokens bigint, edited_chars bigint, encoded_chars bigint"
    return trees.select("doc_id", "text", "edits", "n_tokens", "tree").mapInArrow(lambda b: _recount(b, path), kinds)

"""Finding passages of benchmark items in documents, also when some words were changed.

1. The CGK random walk (Chakraborty, Goldenberg, Koucký) reads a window of words: at each step it writes the
   current word and moves on if a random bit of the word and the step says so. After an insertion or deletion
   two walks soon run in step again, so a small edit distance becomes a small Hamming distance.
2. Bit sampling: a key is made of the words written at a few random steps. Several walks give several keys.
   Every window of an item is looked up by the windows at every fourth word of each document, so a leaked item
   has many chances to be found.
3. Items of fewer than 15 words have too few windows for that. They are cut into one part more than there may be
   edits, so that one part is always unchanged, and these parts are looked up at every word: none is missed.
4. Each candidate is checked by the exact edit distance between the item and the best place near the window.

Benchmark items are the stated query set. They go to the tasks in blocks of a fixed size, one pass over the
documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import BASE, mix, row_blocks, utf8, words

STRIDE = 4
WALKS = 4
#: The steps whose words make up a key: short keys near the start serve short items.
SAMPLES = ((0, 3, 6, 9), (2, 8, 13, 19))
STEPS = 20
BLOCK_ITEMS = 5000
#: Words of a window. Shorter items are ordinary phrases, which only count as leaked without any change.
LEAST_WORDS = 8
#: Items from this length on are found by their windows, shorter ones by their parts.
LONG_WORDS = 15
_FILTER_BITS = np.uint64(44)


def window_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The keys of the windows of words that begin at ``starts``; one column for each walk and sample."""
    padded = np.concatenate([hashes, np.zeros(STEPS + 1, np.uint64)])
    keys = []
    for walk in range(WALKS):
        bits = mix(padded + np.uint64(walk + 1))
        at, written = starts.copy(), {}
        for step in range(STEPS):
            if any(step in s for s in SAMPLES):
                written[step] = padded[at]
            at += ((bits[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
        for k, steps in enumerate(SAMPLES):
            key = np.full(len(starts), walk * len(SAMPLES) + k + 1, np.uint64)
            for step in steps:
                key = key * BASE + written[step]
            keys.append(mix(key))
    return np.stack(keys, axis=1)


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest edited words between ``item`` and any part of ``text``, and where that part ends."""
    steps = np.arange(len(item) + 1)
    column, best = steps.copy(), (len(item), 0)
    for at, word in enumerate(text):
        new = np.empty_like(column)
        new[0] = 0
        new[1:] = np.minimum(column[1:] + 1, column[:-1] + (item != word))
        column = np.minimum.accumulate(new - steps) + steps
        if column[-1] < best[0]:
            best = (int(column[-1]), at + 1)
    return best


def allowed_edits(n_words: int, percent: int) -> int:
    """How many words of an item of ``n_words`` may be changed."""
    return n_words * percent // 100 if n_words >= LEAST_WORDS else 0


def part_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hashes of all runs of ``width`` words."""
    total = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        total = total * BASE + hashes[k : len(total) + k]
    return mix(total + np.uint64(width))


def _index(entries: list[tuple[np.ndarray, int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys with the item and the place in it that each belongs to, from (keys, item, places)."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(e[0] for e in entries)])
    owner = np.repeat(np.array([e[1] for e in entries], np.int64), [len(e[0]) for e in entries])
    place = np.concatenate([np.zeros(0, np.int64), *(e[2] for e in entries)])
    order = np.argsort(keys, kind="stable")
    return keys[order], owner[order], place[order]


class Items:
    """A block of items with the keys of all windows of long ones and of the parts of short ones."""

    def __init__(self, rows: list[tuple[int, str]], percent: int, least_words: int):
        self.ids = [r[0] for r in rows]
        hashes, _, bounds = words(*utf8(pa.array([r[1] for r in rows], pa.large_string())))
        self.words = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        windows, parts = [], {}
        for k, item in enumerate(self.words):
            if len(item) >= LONG_WORDS:
                starts = np.arange(len(item) - LEAST_WORDS + 1)
                own = window_keys(item, starts)
                windows.append((own.ravel(), k, np.repeat(starts, own.shape[1])))
            elif len(item) >= max(least_words, 1):
                cuts = np.linspace(0, len(item), allowed_edits(len(item), percent) + 2).astype(int).tolist()
                for a, b in zip(cuts[:-1], cuts[1:]):
                    parts.setdefault(b - a, []).append((part_hashes(item[a:b], b - a), k, np.array([a])))
        self.keys, self.owner, self.place = _index(windows)
        self.parts = {width: _index(entries) for width, entries in parts.items()}
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.keys >> _FILTER_BITS] = True

    def find(self, hashes: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of an item's number and the word at which it would begin."""
        starts = np.arange(0, len(hashes), STRIDE)
        keys = window_keys(hashes, starts)
        row, column = np.nonzero(self.seen[keys >> _FILTER_BITS])
        keys, found = keys[row, column], set()
        first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        for k in np.flatnonzero(last > first).tolist():
            for hit in range(first[k], last[k]):
                found.add((int(self.owner[hit]), int(starts[row[k]] - self.place[hit])))
        for width, (keys, owner, place) in self.parts.items():
            own = part_hashes(hashes, width)
            first, last = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
            for at in np.flatnonzero(last > first).tolist():
                found.update((int(owner[hit]), int(at - place[hit])) for hit in range(first[at], last[at]))
        return sorted(found)


def _search(batches: Iterator[pa.RecordBatch], items: Items, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        ids, out = batch.column("doc_id").to_pylist(), []
        for lo, hi in row_blocks(offsets):
            hashes, _, bounds = words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            best: dict[tuple[int, int], tuple[int, int]] = {}
            tried = set()
            for item, begin in items.find(hashes):
                want = items.words[item]
                allowed = allowed_edits(len(want), percent)
                row = int(np.searchsorted(bounds, max(begin, 0) + len(want) // 2, side="right")) - 1
                for r in {max(row - 1, 0), min(row, hi - lo - 1), min(row + 1, hi - lo - 1)}:
                    a, b = max(begin - allowed, bounds[r]), min(begin + len(want) + allowed, bounds[r + 1])
                    if b - a < len(want) - allowed or (item, r, begin // 8) in tried or best.get((r, item), (1,))[0] == 0:
                        continue
                    part = hashes[a:b]
                    # Each item word that the part lacks costs an edit.
                    if np.isin(want, part, invert=True).sum() > allowed:
                        continue
                    edits, end = edit_distance(want, part)
                    if edits <= allowed:
                        tried.add((item, r, begin // 8))
                        best[r, item] = min(best.get((r, item), (edits, 1 << 60)), (edits, int(a + end - bounds[r])))
            out += [(ids[lo + r], items.ids[i], len(items.words[i]), *v) for (r, i), v in sorted(best.items())]
        columns = list(zip(*out)) if out else [()] * 5
        names = ["doc_id", "item_id", "item_words", "edits", "end_word"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    percent: int = 20,
    least_words: int = 5,
) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``item_words``, ``edits``, ``end_word``.

    An item is found where at most ``percent`` of its words have to be inserted, deleted or replaced; A to Z are
    lower-cased. Items of fewer than eight words must occur unchanged, and those of fewer than ``least_words``, which any
    text may hold by chance, are not searched for. ``end_word`` is the number of words up to the end of the best
    place. Null and empty texts hold no item, and items with null ids are left out. Repeated rows give repeated
    results. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = benchmark.select(F.col(item_id_col).cast("bigint"), F.col(item_text_col).cast("string")).dropna().distinct()
    kinds = "doc_id bigint, item_id bigint, item_words bigint, edits bigint, end_word bigint"
    found = []
    for block in batched(rows.toLocalIterator(), BLOCK_ITEMS):
        shared = docs.sparkSession.sparkContext.broadcast(Items([tuple(r) for r in block], percent, least_words))
        found.append(texts.mapInArrow(lambda b, items=shared: _search(b, items.value, percent), kinds))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], kinds)

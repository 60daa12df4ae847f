"""Stretches of a text that repeat the same words over and over.

A dictionary of basic factors names every run of 4, 8, 16, ... words that occurs more than once in a document, so
that two of them are compared by one number. For each of these lengths, the later occurrences of a factor within
twice its length propose periods. As occurrences so close together stand at equal distances, all but the first of
such a row have the same word before them; a proposal is only followed where the words before differ, because
there a repetition begins. Names of ever shorter factors then find where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import BASE, mix, row_blocks, utf8

#: Words of the shortest factors that get names.
SHORTEST = 4
#: Words of the shortest repetition that is reported.
LEAST_WORDS = 12


def _expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``count`` numbers from ``first``: which range each number is of, and all the numbers."""
    of = np.repeat(np.arange(len(first)), count)
    return of, first[of] + np.arange(len(of)) - (np.cumsum(count) - count)[of]


def _proposals(at: np.ndarray, name: np.ndarray, before: np.ndarray, least: int, most: int) -> np.ndarray:
    """Pairs (place, period): equal factors ``least`` to ``most`` words apart with different words before them.

    ``at`` are places of factors, sorted by ``name`` and place; ``before`` is the word before each.
    """
    reach = int(at.max()) + most + 2
    place = name * reach + at
    low, high = np.searchsorted(place, place + least), np.searchsorted(place, place + most, side="right")
    # Neighbours in the list with one name and one word before them form a section.
    cut = np.r_[True, (name[1:] != name[:-1]) | (before[1:] != before[:-1])]
    section, starts = np.cumsum(cut) - 1, np.r_[np.flatnonzero(cut), len(at), len(at)]
    found, row, step = [np.zeros((0, 2), np.int64)], np.arange(len(at)), 0
    while len(row):
        step += 1
        other = np.minimum(section[row] + step, len(starts) - 2)
        row, other = row[(near := starts[other] < high[row])], other[near]
        a, b = np.maximum(starts[other], low[row]), np.minimum(starts[other + 1], high[row])
        differs = before[row] != before[starts[other]]
        of, partner = _expand(a, np.where(differs, np.maximum(b - a, 0), 0))
        found.append(np.stack([at[row[of]], at[partner] - at[row[of]]], axis=1))
    return np.concatenate(found)


def find_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all maximal repetitions of ``words``, sorted by start and period.

    ``words`` are numbers that stand for words; ``bounds`` has the first word of each document and the end of the
    last, and no repetition spans two documents. A repetition is at least twice its smallest period long and has
    ``least_words`` words or more, 12 at least.
    """
    n = len(words)
    end = np.repeat(bounds[1:], np.diff(bounds))
    before = np.r_[-1, words[:-1]]
    before[bounds[:-1][bounds[:-1] < n]] = -1
    live = np.flatnonzero(np.arange(n) + SHORTEST <= end)
    key = end[live].astype(np.uint64)
    for k in range(SHORTEST):
        key = mix(key * BASE + words[live + k].astype(np.uint64))
    size, names, proposed = SHORTEST, [], [np.zeros((0, 2), np.int64)]
    while len(live):
        order = np.argsort(key, kind="stable")
        new = np.r_[True, key[order[1:]] != key[order[:-1]], True]
        twice = ~(new[:-1] & new[1:])
        at, name = live[order[twice]], np.cumsum(new[:-1])[twice]
        if not len(at):
            break
        names.append(np.full(n, -1, dtype=np.int32))
        names[-1][at] = name
        pairs = _proposals(at, name, before[at], 1 if size == SHORTEST else size + 1, 2 * size)
        # A repetition holds its period twice: the factor that ends the first must also end the second.
        first = pairs[:, 0] + np.maximum(pairs[:, 1] - size, 0)
        last = np.minimum(first + pairs[:, 1], n - 1)
        proposed.append(pairs[(names[-1][first] >= 0) & (names[-1][first] == names[-1][last])])
        live = np.sort(at)
        live = live[live + 2 * size <= end[live]]
        live = live[names[-1][live + size] >= 0]
        key = names[-1][live].astype(np.int64) << 32 | names[-1][live + size]
        size *= 2
    start, period = np.concatenate(proposed).T
    stop = start + period
    for level in reversed(range(len(names))):
        going = np.arange(len(start))
        while len(going):
            here = np.minimum(stop[going], n - 1)
            name = names[level][here]
            going = going[(stop[going] < n) & (name >= 0) & (name == names[level][here - period[going]])]
            stop[going] += SHORTEST << level
    for _ in range(SHORTEST - 1):
        going = np.flatnonzero(stop < end[start])
        going = going[words[stop[going]] == words[stop[going] - period[going]]]
        stop[going] += 1
    length = stop - start
    rows = np.stack([start, length, period], axis=1)[length >= np.maximum(2 * period, least_words)]
    # Multiples of the smallest period give the same stretch.
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)][: len(rows)]]


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and the first word of each row; null has none."""
    lists = pc.ascii_split_whitespace(column.cast(pa.large_string()).fill_null(""))
    flat, offsets = lists.flatten(), np.asarray(lists.offsets)
    real = pc.greater(pc.binary_length(flat), 0)
    counted = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    return flat.filter(real), counted[offsets - offsets[0]]


def _collapse(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The repetitions of each text (numbered from its first word), row bounds in them, and what is left."""
    words, bounds = split_words(column)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    runs = find_runs(codes, bounds)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    lists = pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(kept)][bounds], words.filter(pa.array(kept)))
    text = pc.binary_join(lists, pa.scalar(" ", pa.large_string()))
    row = np.searchsorted(bounds, runs[:, 0], side="right") - 1
    return runs - np.stack([bounds[row], 0 * row, 0 * row], axis=1), np.searchsorted(row, np.arange(len(column) + 1)), text


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for each row: where its words repeat periodically, and the text with each such
    stretch cut to its first period.

    Words are what white space parts. ``runs`` has the ``start`` (word number from 0), ``length`` and smallest
    ``period`` of every maximal repetition of 12 or more words that holds its period at least twice, by start and
    period. ``collapsed`` joins the words that are left by single spaces. Null, empty and blank texts have no runs and
    an empty ``collapsed``. Repeated rows and null ids are kept as they are; other columns aren't read.
    """
    record = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = utf8(batch.column(1))[1]
            for lo, hi in row_blocks(offsets, 1 << 21):
                runs, bounds, text = _collapse(batch.column(1).slice(lo, hi - lo))
                rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(record))
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), lists, text.cast(pa.string())], names=["id", "runs", "collapsed"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(collapse, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return out.withColumnRenamed("id", id_col)

"""Packing tokenised documents into sequences of a fixed length, with almost no padding.

1. Tokenise, add an end token, and cut documents that are longer than a sequence into pieces.
2. The histogram of piece lengths (at most one row per length) goes to the driver, where a configuration
   linear program over it is solved: a configuration is a multiset of lengths that fit one sequence. Multiplicative
   weights price the lengths, and an unbounded knapsack finds the configuration of the greatest price.
   The solution is rounded to whole sequences; short pieces and the remainder are packed best-fit.
3. Spark ranks the pieces within their length, and each takes the place that the plan has for its rank.

The plan's size depends on the sequence length, not on the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.arrays import row_blocks, utf8
from marketlens.llm.scratch import Scratch
from marketlens.llm.word_tokens import WordEncoder

SALTS = 64
# The linear program tells lengths apart by this part of a sequence, or exactly if there are only a few.
UNITS, FEW_LENGTHS = 128, 32


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _encoded(encoder: WordEncoder, column: pa.Array) -> Iterator[bytes]:
    _, offsets = utf8(column)
    for lo, hi in row_blocks(offsets):
        yield from encoder.encode([t or "" for t in column[lo:hi].to_pylist()])


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end: int) -> Iterator[pa.RecordBatch]:
    encoder, last = _encoder(tokenizer), np.array([end], dtype="<u4").tobytes()
    for batch in batches:
        out = []
        for doc, ids in zip(batch.column("doc_id").to_pylist(), _encoded(encoder, batch.column("text"))):
            ids += last
            for k in range(0, len(ids), 4 * length):
                piece = ids[k : k + 4 * length]
                out.append((doc, k // (4 * length), k // 4, len(piece) // 4, zlib.crc32(piece)))
        columns = list(zip(*out)) if out else [()] * 5
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds)], names=names)


def best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Counter:
    """The multiset of ``lengths`` (ascending) of greatest total price that fits ``capacity``."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        n = np.searchsorted(lengths, room, side="right")
        if n:
            worth = value[room - lengths[:n]] + prices[:n]
            best = int(worth.argmax())
            if worth[best] > value[room]:
                value[room], choice[room] = worth[best], best
    found, room = Counter(), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            found[int(choice[room])] += 1
            room -= int(lengths[choice[room]])
    return found


def solve_configurations(
    sizes: np.ndarray, wanted: np.ndarray, capacity: int, accuracy: float = 0.3
) -> dict[tuple[tuple[int, int], ...], float]:
    """A fractional solution of the configuration linear program: how many sequences use each configuration.

    The program asks for the fewest sequences that hold ``wanted[k]`` pieces of each ``sizes[k]`` (ascending). By
    multiplicative weights, the price of a size falls exponentially with the share of its pieces that are covered;
    the knapsack finds the configuration of greatest price, which is then used for a part of the pieces.
    A configuration is given as (index of size, count) pairs. Smaller ``accuracy`` values take more steps.
    """
    use: Counter = Counter()
    cover = np.zeros(len(sizes))
    goal = np.log(len(sizes) + 1) / accuracy
    while len(sizes) and cover.min() < goal:
        live = np.flatnonzero(cover < goal)
        prices = np.exp(cover.min() - cover[live]) / wanted[live]
        found = best_configuration(sizes[live], prices, capacity)
        items = tuple(sorted((int(live[k]), n) for k, n in found.items()))
        step = accuracy * min(wanted[k] / n for k, n in items)
        use[items] += step
        for k, n in items:
            cover[k] += n * step / wanted[k]
    return {items: times / cover.min() for items, times in use.items()}


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Configurations (length: count) and how many sequences use each, covering the histogram exactly.

    The linear program covers lengths above a sixteenth of a sequence. If they are many, it takes them rounded up to
    1/128 of a sequence. Its solution is rounded to whole sequences so that running totals keep to it. Short pieces, and what rounding left over, then go
    best-fit into the room that is left and into new sequences.
    """
    left = Counter({k: n for k, n in histogram.items() if n})
    short = capacity // 16
    unit = max(1, capacity // UNITS) if sum(k > short for k in left) > FEW_LENGTHS else 1
    # A little room is kept free for short pieces if there are enough of them to fill it.
    tokens, short_tokens = (sum(k * n for k, n in left.items() if k <= top) for top in (capacity, short))
    room = capacity // unit - (unit > 1 and short_tokens * capacity >= 2 * unit * tokens)
    classes: dict[int, list[int]] = {}
    for length in sorted(left):
        if length > short and -(-length // unit) <= room:
            classes.setdefault(-(-length // unit), []).append(length)
    wanted = np.array([sum(left[k] for k in own) for own in classes.values()], dtype=float)
    solution = solve_configurations(np.array([*classes], dtype=np.int64), wanted, room)
    pools = [*classes.values()]
    rooms: dict[int, list[tuple[Counter, int]]] = {}
    total, rounded = 0.0, 0
    for items, share in sorted(solution.items(), key=lambda entry: -entry[1]):
        total += share
        times, rounded = round(total) - rounded, round(total)
        while times and (drawn := _draw(items, pools, left)):
            used = min(times, *(left[k] // n for k, n in drawn.items()))
            left.subtract({k: n * used for k, n in drawn.items()})
            rooms.setdefault(capacity - sum(k * n for k, n in drawn.items()), []).append((drawn, used))
            times -= used
    return best_fit(left, capacity, rooms)


def _draw(items: tuple[tuple[int, int], ...], pools: list[list[int]], left: Counter) -> Counter:
    """Lengths for one sequence of a configuration: the longest of each class that are left."""
    drawn: Counter = Counter()
    for k, n in items:
        while pools[k] and not left[pools[k][-1]]:
            pools[k].pop()
        for length in reversed(pools[k]):
            got = min(n, left[length])
            if got:
                drawn[length] = got
                n -= got
            if not n:
                break
    return drawn


def best_fit(left: Counter, capacity: int, rooms: dict[int, list[tuple[Counter, int]]]) -> list[tuple[Counter, int]]:
    """Best-fit decreasing on a histogram: sequences with equal room are filled together.

    ``rooms`` holds sequences that are already begun, by the room left in them.
    """
    for length in sorted((k for k in left if left[k] > 0), reverse=True):
        need = left[length]
        while need:
            room = min((r for r in rooms if r >= length), default=0)
            if room:
                items, times = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room]
                each = room // length
                used = min(times, -(-need // each))
                if used < times:
                    rooms.setdefault(room, []).append((items, times - used))
            else:
                items, room, each = Counter(), capacity, capacity // length
                used = -(-need // each)
            # The last sequence of a group may take fewer pieces than the others.
            full, rest = divmod(need, each) if need < used * each else (used, 0)
            for n, times in ((each, full), (rest, 1 if rest else 0)):
                if times:
                    grown = items + Counter({length: n})
                    rooms.setdefault(room - n * length, []).append((grown, times))
            need -= full * each + rest
    return [group for groups in rooms.values() for group in groups]


def _slots(plan: list[tuple[Counter, int]]) -> dict[int, np.ndarray]:
    """For each length rows of first rank, first sequence, pieces per sequence and offset, by rank."""
    slots: dict[int, list] = {}
    used: Counter = Counter()
    sequence = 0
    for items, times in plan:
        offset = 0
        for length, n in items.items():
            slots.setdefault(length, []).append((used[length], sequence, n, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return {k: np.array(v, dtype=np.int64) for k, v in slots.items()}


def _place(batches: Iterator[pa.RecordBatch], slots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length = batch.column("length").to_numpy()
        rank = batch.column("rank").to_numpy()
        sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        for value in np.unique(length).tolist():
            own = np.flatnonzero(length == value)
            table = slots[value]
            first, base, each, start = table[np.searchsorted(table[:, 0], rank[own], side="right") - 1].T
            copy, nth = np.divmod(rank[own] - first, each)
            sequence[own], offset[own] = base + copy, start + nth * value
        columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 4096,
    end: int = 1,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence of at most ``length`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of
    its little-endian 32-bit ids), ``sequence_id`` and ``offset``. Sequences are filled from offset 0 without gaps. A
    null or empty text is just the ``end`` token. Only documents longer than a sequence are cut. Repeated rows are
    packed each on their own. Other columns are ignored. ``tokenizer`` is a tokenizer file with word ends, by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    scratch = Scratch(docs.sparkSession, "packing")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = scratch.save(
        texts.mapInArrow(
            lambda b: _pieces(b, path, length, end),
            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint",
        )
    )
    # A common length is ranked in several tasks: first by salt, then within it.
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS))
    counts = pieces.groupBy("length", salt.alias("salt")).count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")
    counts = scratch.save(counts.withColumn("before", before))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    slots = _slots(plan_sequences(histogram, length))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")) - 1
    # At most one row per length and salt, whatever the corpus holds.
    ranked = pieces.withColumn("salt", salt).withColumn("within", within).join(F.broadcast(counts), ["length", "salt"])
    ranked = ranked.withColumn("rank", (F.col("before") + F.col("within")).cast("bigint"))
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    kinds = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return ranked.mapInArrow(lambda b: _place(b, slots), kinds)

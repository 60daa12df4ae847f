"""Removing every long byte string that occurs earlier in the corpus.

A position is repeated when the suffix that starts there shares its first 100 bytes with the suffix at an
earlier position. As in induced suffix sorting, only sample suffixes are sorted, and the order among them
decides about the positions between them:

1. The sample position of a 100-byte window is its 32-gram with the least hash, so equal windows have
   equal samples. Neighbouring windows mostly share one: about 35 of them become one tuple of the
   sample's hash, the common context's hash and the place.
2. Spark's external sort, which spills to disk, brings equal samples together. A tuple whose context
   occurs earlier is repeated as a whole. One that is first, and alone with its sample, is new as a whole.
3. The samples that occur in different contexts recur with a longer common prefix. Each tuple is split into the
   windows that reach far to the left of the sample and those that reach far to its right; either half has a core
   of 66 bytes that all its windows hold. Halves whose core is alone are new.
4. Of the halves that are left, windows are sorted one by one.

A full suffix array of the corpus would take several times its size on disk; the tuples take less than
the text itself. Nothing is gathered by key, so a string that a third of all documents hold costs one
sorted tuple for each occurrence and sample.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.arrays import BASE, BLOCK_BYTES, mix, prefix_hash, range_hash, utf8
from marketlens.llm.scratch import Scratch
from marketlens.llm.spans import merge, without

GRAM = 32
_PLACE = np.uint64(BLOCK_BYTES * 2 - 1)


def _pieces(lengths: np.ndarray, width: int) -> Iterator[list[tuple[int, int, int]]]:
    """Groups of ``(row, start, end)`` of at most about a block; long rows are cut with all windows kept."""
    group, size = [], 0
    for row in np.flatnonzero(lengths >= width).tolist():
        n = int(lengths[row])
        for start in range(0, n - width + 1, BLOCK_BYTES - width):
            end = min(n, start + BLOCK_BYTES - 1)
            if size + end - start > BLOCK_BYTES and group:
                yield group
                group, size = [], 0
            group.append((row, start, end))
            size += end - start
    if group:
        yield group


def window_samples(data: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` bytes the place of its 32-gram with the least hash, the first if equal."""
    prefix = prefix_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    least = mix(range_hash(prefix, at, at + GRAM)) & ~_PLACE | at.astype(np.uint64)
    need, have = width - GRAM + 1, 1
    while have < need:
        step = min(have, need - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return (least & _PLACE).astype(np.int64)


def _tuples(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for group in _pieces(np.diff(offsets), width):
            rows, starts, ends = np.array(group).T
            block = np.concatenate([data[offsets[r] + a : offsets[r] + b] for r, a, b in group])
            bounds = np.concatenate([[0], np.cumsum(ends - starts)])
            sample = window_samples(block, width)
            piece = np.repeat(np.arange(len(group)), ends - starts)[: len(sample)]
            inside = np.arange(len(sample)) + width <= bounds[piece + 1]
            new = np.r_[True, (sample[1:] != sample[:-1]) | (piece[1:] != piece[:-1])]
            first = np.flatnonzero(new & inside)
            stop = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True]) + 1
            prefix = prefix_hash(block)
            gram = mix(range_hash(prefix, sample[first], sample[first] + GRAM))
            shape = ((sample[first] - first) << 8 | (stop - first)).astype(np.uint64)
            context = mix(range_hash(prefix, first, stop + width - 1) * BASE + shape)
            own = piece[first]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(gram.view(np.int64)),
                    pa.array(context.view(np.int64)),
                    pa.array(ids[rows[own]].astype(np.int64)),
                    pa.array(first - bounds[own] + starts[own]),
                    pa.array((stop - first).astype(np.int32)),
                    pa.array((sample[first] - first).astype(np.int32)),
                ],
                names=["gram", "context", "doc_id", "start", "windows", "lead"],
            )


def _halves(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The two halves of each tuple's windows, with the hash of the bytes that all windows of the half hold."""
    reach = (width - GRAM) // 2
    for batch in batches:
        batch = batch.filter(batch.column("tuples").is_valid())
        found = [np.zeros((5, 0), np.int64)]
        for doc, text, tuples in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "tuples"))):
            prefix = prefix_hash(np.frombuffer(text.encode(), dtype=np.uint8))
            gram, start, count, lead = np.array([(t["gram"], t["start"], t["windows"], t["lead"]) for t in tuples], dtype=np.int64).T
            # Windows up to this one hold so many bytes before the sample, later ones at least as many after it.
            middle = np.clip(start + lead - reach + 1, start, start + count)
            for side, first, stop in ((0, start, middle), (1, middle, start + count)):
                there = np.flatnonzero(first < stop)
                at = (start + lead)[there] - (0 if side else reach)
                core = mix(range_hash(prefix, at, at + GRAM + reach) + np.uint64(side)).view(np.int64)
                found.append(np.stack([gram[there], core, np.full(len(there), doc), first[there], (stop - first)[there]]))
        yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(found, axis=1))], names=["gram", "core", "doc_id", "start", "windows"])


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The windows of tuples whose sample has several contexts, one row each."""
    for batch in batches:
        grams, ids, where = [], [], []
        hashes = []
        batch = batch.filter(batch.column("tuples").is_valid())
        for doc, text, tuples in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "tuples"))):
            prefix = prefix_hash(np.frombuffer(text.encode(), dtype=np.uint8))
            gram, start, count = np.array([(t["gram"], t["start"], t["windows"]) for t in tuples], dtype=np.int64).T
            at = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            grams.append(np.repeat(gram, count))
            hashes.append(mix(range_hash(prefix, at, at + width)).view(np.int64))
            ids.append(np.full(len(at), doc))
            where.append(at)
        if ids:
            arrays = [pa.array(np.concatenate(x)) for x in (grams, hashes, ids, where)]
            yield pa.RecordBatch.from_arrays(arrays, names=["gram", "context", "doc_id", "start"])


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            text = text.encode()
            runs = merge(np.array([(s["start"], s["start"] + s["windows"] + width - 1) for s in spans or ()], dtype=np.int64))
            kept = without(text, runs)
            pairs = [{"start": a, "end": b} for a, b in runs.tolist()]
            rows.append((len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept, pairs))
        columns = list(zip(*rows)) if rows else [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), _SPANS]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "removed"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)], names=names)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows whose gram and context occur earlier: in a smaller document, or further left in the same one."""
    place = F.struct("doc_id", "start")
    order = Window.partitionBy("gram", "context").orderBy("doc_id", "start")
    return rows.withColumn("earlier", F.first(place).over(order) != place)


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 100
) -> DataFrame:
    """Each document without the bytes of strings of ``width`` bytes that start earlier in the corpus.

    Earlier means a smaller id, or further left in the same text. Strings are judged on the texts as given and
    never cross documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256``, ``kept`` (the remaining bytes) and ``removed`` (their ranges). A null text is empty; texts
    shorter than ``width`` stay whole. Repeated rows of one id and text are one document and come back once for
    each row. Other columns are ignored.
    """
    if not GRAM <= width <= 255:
        raise ValueError(f"width must be from {GRAM} to 255")
    scratch = Scratch(docs.sparkSession, "suffix-dedup")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"))
    kinds = "gram bigint, context bigint, doc_id bigint, start bigint"
    tuples = texts.mapInArrow(lambda b: _tuples(b, width), kinds + ", windows int, lead int")
    # Sorted by gram, then context: a gram's neighbours show whether it has more than one context.
    along = Window.partitionBy("gram").orderBy("context", "doc_id", "start")
    lone = F.coalesce(F.lag("context").over(along), F.lead("context").over(along)).isNull()
    shared = tuples.withColumn("lone", lone).where(~F.col("lone")).drop("lone")
    ends = Window.partitionBy("gram")
    mixed = F.min("context").over(ends) != F.max("context").over(ends)
    judged = scratch.save(_repeated(shared.withColumn("mixed", mixed)).where("earlier or mixed"))

    open_ones = judged.where("mixed and not earlier").groupBy("doc_id")
    open_ones = open_ones.agg(F.collect_set(F.struct("gram", "start", "windows", "lead")).alias("tuples"))
    # All joins are left joins over the same columns, so that Spark shuffles the texts once.
    halves = texts.join(open_ones, "doc_id", "left").mapInArrow(
        lambda b: _halves(b, width), "gram bigint, core bigint, doc_id bigint, start bigint, windows bigint"
    )
    near = Window.partitionBy("gram", "core").orderBy("doc_id", "start")
    shared = F.coalesce(F.lag("start").over(near), F.lead("start").over(near)).isNotNull()
    open_ones = scratch.save(halves.withColumn("shared", shared).where("shared")).groupBy("doc_id")
    open_ones = open_ones.agg(F.collect_list(F.struct(F.col("core").alias("gram"), "start", "windows")).alias("tuples"))
    single = texts.join(open_ones, "doc_id", "left").mapInArrow(lambda b: _windows(b, width), kinds)
    single = _repeated(single).where("earlier").select("doc_id", "start", F.lit(1).alias("windows"))

    spans = judged.where("earlier").select("doc_id", "start", "windows").union(single)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    result = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary, "
    return texts.join(spans, "doc_id", "left").mapInArrow(
        lambda b: _cut(b, width), result + "removed array<struct<start: bigint, end: bigint>>"
    )

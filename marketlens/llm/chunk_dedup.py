"""Removing repeated passages with content-defined chunks.

A text is cut where a gear rolling hash over the last 16 bytes is less than at the 15 places on either side, so
that an insertion moves only the cuts beside it. Chunks hold about 31 bytes and are rarely much longer, so that
a passage of some 50 words always has cuts near both of its ends. A chunk whose digest occurs earlier in the corpus is repeated; runs
of repeated chunks of at least ``min_bytes`` are removed, and shorter ones, such as a common phrase, stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import SYMBOLS, mix, prefix_hash, range_hash, row_blocks, utf8
from marketlens.llm.scratch import Scratch
from marketlens.llm.spans import merge, whole_characters, without

MOST = 512
#: Bytes that a gear hash covers, and places on either side of a cut that have no lesser hash.
GEAR_BYTES, REACH = 16, 15
GEAR = (SYMBOLS >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """``h[i] = 2 * h[i - 1] + gear[data[i]]`` modulo 2**32, of the last 16 bytes, by doubling."""
    h, span = GEAR[data], 1
    while span < GEAR_BYTES:
        h[span:] += h[:-span] << np.uint32(span)
        span *= 2
    return h


def cut_places(data: np.ndarray) -> np.ndarray:
    """The places after which ``data`` is cut: the first of the least gear hashes around it."""
    h = gear_hash(data)
    if len(h) <= 2 * REACH:
        return np.zeros(0, dtype=np.int64)
    least, have = h, 1
    while have < REACH:
        step = min(have, REACH - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    own = h[REACH:-REACH]
    return np.flatnonzero((own < least[: len(own)]) & (own <= least[REACH + 1 :])) + REACH


def chunk_ends(cuts: list[int], start: int, end: int) -> list[int]:
    """The ends of the chunks of ``[start, end)``: at the cuts, but at most 512 bytes apart."""
    out = []
    for cut in [*cuts, end]:
        while cut - start > MOST:
            start += MOST
            out.append(start)
        if cut > start:
            out.append(cut)
            start = cut
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for lo, hi in row_blocks(offsets):
            block, bounds = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
            cuts = cut_places(block)
            # No hash that decides about a cut may see the text before or after.
            own = np.searchsorted(bounds, cuts, side="right") - 1
            cuts = cuts[(cuts - bounds[own] >= REACH + GEAR_BYTES - 1) & (cuts + REACH < bounds[own + 1])] + 1
            at, cuts = np.searchsorted(cuts, bounds), cuts.tolist()
            ends = [chunk_ends(cuts[at[r] : at[r + 1]], int(bounds[r]), int(bounds[r + 1])) for r in range(hi - lo)]
            count = np.array([len(e) for e in ends])
            end = np.array([x for e in ends for x in e], dtype=np.int64)
            row = np.repeat(np.arange(hi - lo), count)
            start = np.r_[0, end[:-1]] if len(end) else end
            prefix = prefix_hash(block)
            digest = mix(range_hash(prefix, start, end) + (end - start).astype(np.uint64))
            # Equal chunks of one text stand side by side in this order, the leftmost first.
            order, again = np.lexsort((digest, row)), np.zeros(len(row), dtype=bool)
            same = (digest[order[1:]] == digest[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
            again[order[1:][same]] = True
            columns = digest.view(np.int64), ids[lo:hi][row], start - bounds[row], (end - start).astype(np.int32), again
            names = ["digest", "doc_id", "start", "bytes", "again"]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=names)


def _cut(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, chunks in zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist()):
            data = (text or "").encode()
            runs = merge(np.array([(c["start"], c["start"] + c["bytes"]) for c in chunks or ()], dtype=np.int64))
            runs = whole_characters(data, runs[runs[:, 1] - runs[:, 0] >= min_bytes])
            kept = without(data, runs)
            digest = hashlib.sha256(kept).hexdigest()
            rows.append((text and kept.decode(), len(data), len(data) - len(kept), len(runs), digest))
        columns = list(zip(*rows)) if rows else [()] * 5
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        names = [*batch.schema.names[:-2], "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, columns, kinds)], names=names)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 128, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each document without passages whose chunks occur earlier: at a smaller id, or further left.

    Returns ``doc_id``, the columns in ``keep``, ``text`` (what remains), ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept_sha256``. A null text stays null and counts as empty. Repeated rows of one id and text are one
    document and come back once for each row. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), *keep, F.col(text_col).cast("string").alias("text"))
    schema = "digest bigint, doc_id bigint, start bigint, bytes int, again boolean"
    chunks = texts.select("doc_id", "text").mapInArrow(_chunks, schema)
    # The first holder comes from partial minima. Read from a table, it leaves Spark free to split the join's common chunks.
    first = chunks.groupBy("digest", "bytes").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("again").alias("within")
    )
    first = first.where("first < last or within").select("digest", "bytes", "first")
    first = Scratch(docs.sparkSession, "repeated-passages").save(first)
    repeated = chunks.join(first, ["digest", "bytes"]).where("again or doc_id > first").groupBy("doc_id")
    repeated = repeated.agg(F.collect_list(F.struct("start", "bytes")).alias("repeated"))
    both = texts.join(repeated, "doc_id", "left").select("doc_id", *keep, "text", "repeated")
    return both.mapInArrow(
        lambda b: _cut(b, min_bytes),
        both.drop("text", "repeated")
        .schema.add("text", "string")
        .add("n_bytes", "long")
        .add("n_removed", "long")
        .add("n_spans", "long")
        .add("kept_sha256", "string"),
    )

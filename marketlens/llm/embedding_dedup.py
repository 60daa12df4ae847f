"""Near duplicates among embeddings, found by search on a neighbour graph.

1. Equal vectors count as one, with the number of its copies.
2. Centres fitted on a bounded sample divide the rest into cells. Each vector joins the cells of its nearest centres,
   so that cells overlap; a crowded cell is dealt over several parts.
3. Each part builds a robust-pruned graph, and a vector's lists of neighbours from all its cells are united.
4. Each vector searches its cells from their medoids. A find that is at home in another cell sends the search on to
   that cell, until nothing new turns up. Finds are verified in double precision and only counted: no list of all
   pairs is made, so a large group of near copies costs one row for each member and part.
5. An audit compares a sample of vectors with all others. If too few links were found, cells overlap more widely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.scratch import Scratch
from marketlens.llm.vector_graph import least_labels, pruned_neighbours, range_search
from marketlens.llm.vectors import is_finite, matrix

#: Vectors in one part of a cell.
PART_ROWS = 1000
#: Vectors from which centres are fitted, and the vectors for each centre among them.
SAMPLE_ROWS, SAMPLE_PER_CENTRE = 32_768, 8
#: Cells that each vector joins; the next number is tried where the audit misses links.
OVERLAPS = (3, 6, 12)
AUDIT_ROWS, LEAST_RECALL = 2000, 0.95


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)``: finite vectors that aren't zero, scaled to length one in double precision."""
    v = F.col(vector_col).cast("array<double>")
    # Scaled by the largest entry first, so that squares neither overflow nor vanish.
    top = F.array_max(F.transform(v, F.abs))
    rows = vectors.where(is_finite(F.col(vector_col)) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), v.alias("v"), top.alias("top"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
            if len(sizes):
                flat = flat / np.repeat(batch.column("top").to_numpy(), sizes)
                starts = np.cumsum(sizes) - sizes
                flat = flat / np.repeat(np.sqrt(np.add.reduceat(flat * flat, starts)), sizes)
            offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(flat + 0.0))], names=["id", "v"])

    return rows.where("top > 0").mapInArrow(scale, "id bigint, v array<double>")


def _centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` directions around which the sample gathers."""
    centres = sample[np.random.default_rng(1).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, total / np.maximum(size, 1e-9), centres)
    return centres


def _join_cells(batches: Iterator[pa.RecordBatch], centres: np.ndarray, overlap: int) -> Iterator[pa.RecordBatch]:
    """One row for each vector and cell that it joins; ``home`` is the cell of the nearest centre."""
    for batch in batches:
        if not batch.num_rows:
            continue
        near = matrix(batch.column("v")) @ centres.T
        k = min(overlap, len(centres))
        cells = np.argsort(-near, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(cells)), k)
        out = batch.take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [*out.columns, pa.array(cells.ravel().astype(np.int32)), pa.array(cells[row, 0].astype(np.int32))],
            names=[*batch.schema.names, "cell", "home"],
        )


def _build(part: pa.Table) -> pa.Table:
    part = part.combine_chunks()
    ids = part["id"].to_numpy()
    lists = pruned_neighbours(matrix(part["v"].combine_chunks()))
    return pa.table({"id": ids, "neighbours": pa.array([ids[near] for near in lists], pa.list_(pa.int64()))})


def _search(asking: pa.Table, members: pa.Table, threshold: float) -> pa.Table:
    """Links of each query to the members at home here, the least id it reaches, and cells to go on to."""
    empty = {"id": pa.int64(), "links": pa.int64(), "least": pa.int64(), "onward": pa.list_(pa.int32())}
    if not asking.num_rows or not members.num_rows:
        return pa.Table.from_pylist([], pa.schema(empty))
    ids, order = np.unique(members["id"].to_numpy(), return_index=True)
    members = members.take(order)
    here, home, copies = members["cell"][0].as_py(), members["home"].to_numpy(), members["copies"].to_numpy()
    lists = members["neighbours"].combine_chunks()
    source, target = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False)), lists.flatten().to_numpy()
    place = np.minimum(np.searchsorted(ids, target), len(ids) - 1)
    source, place = source[(inside := ids[place] == target)], place[inside]
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[source, place] = linked[place, source] = True
    query = asking["id"].to_numpy()
    own = np.minimum(np.searchsorted(ids, query), len(ids) - 1)
    own = np.where(ids[own] == query, own, -1)
    found = range_search(matrix(members["v"].combine_chunks()), linked, matrix(asking["v"].combine_chunks()), own, threshold)
    found[(own >= 0).nonzero()[0], own[own >= 0]] = False
    least, reached = least_labels(found, query, ids)
    other = np.flatnonzero(home != here)
    onward = [np.unique(home[other[row]]).astype(np.int32) for row in found[:, other]]
    asked = pa.table({"id": query, "links": found @ np.where(home == here, copies, 0), "least": least, "onward": pa.array(onward, empty["onward"])})
    joined = reached < ids
    rest = pa.table({"id": ids[joined], "links": np.zeros(joined.sum(), np.int64), "least": reached[joined], "onward": pa.array([[]] * int(joined.sum()), empty["onward"])})
    return pa.concat_tables([asked, rest]).cast(pa.schema(empty))


def _find(units: DataFrame, centres: np.ndarray, overlap: int, threshold: float, scratch: Scratch) -> DataFrame:
    """``(id, links, least)`` rows whose sums and links describe all that was found."""
    schema = "id bigint, v array<double>, copies bigint, cell int, home int"
    joined = scratch.save(units.mapInArrow(lambda b: _join_cells(b, centres, overlap), schema))
    # At most one row for each centre.
    parts = joined.groupBy("cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(scratch.save(parts))
    dealt = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    members = joined.join(parts, "cell").withColumn("part", dealt)
    lists = members.groupBy("cell", "part").applyInArrow(_build, "id bigint, neighbours array<bigint>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    members = scratch.save(members.join(united, "id"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    answers, asked = None, joined.select("id", "cell")
    queries = joined.select("id", "v", "cell")
    while True:
        # Each part of the queries meets each part of the members.
        asking = queries.join(parts, "cell").withColumn("asks", dealt).withColumn("part", every)
        there = members.join(F.broadcast(queries.select("cell").distinct()), "cell", "left_semi").withColumn("asks", every)
        pairs = asking.groupBy("cell", "part", "asks").cogroup(there.groupBy("cell", "part", "asks"))
        found = pairs.applyInArrow(lambda a, m: _search(a, m, threshold), "id bigint, links bigint, least bigint, onward array<int>")
        found = scratch.save(found)
        answers = found if answers is None else answers.unionByName(found)
        onward = found.select("id", F.explode("onward").alias("cell")).distinct().join(asked, ["id", "cell"], "left_anti")
        onward = scratch.save(onward)
        if onward.isEmpty():
            return answers.drop("onward")
        asked = asked.unionByName(onward)
        queries = onward.join(units.select("id", "v"), "id")


def count_links(units: DataFrame, sample: DataFrame, threshold: float) -> DataFrame:
    """``(id, n_links)``: how many of all vectors each of a small ``sample`` is linked with, by comparing them all."""
    rows = sample.select("id", "v").orderBy("id").collect()
    ids, queries = np.array([r.id for r in rows], np.int64), np.array([r.v for r in rows])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                total += ((queries @ matrix(batch.column("v")).T) >= threshold) @ batch.column("copies").to_numpy()
        yield pa.RecordBatch.from_pydict({"id": ids, "n": total})

    counted = units.select("v", "copies").mapInArrow(compare, "id bigint, n bigint") if len(ids) else None
    if counted is None:
        return sample.sparkSession.createDataFrame([], "id bigint, n_links bigint")
    return counted.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each vector: how many others have a cosine of ``threshold`` or more
    with it, the smallest id that such links reach, and whether that is its own.

    Ids are whole numbers. Vectors that are null, empty, zero or hold a null, NaN or infinite entry link with nothing;
    so do those of another length than the commonest, and rows without an id, whose ``component_id`` is null. Rows
    that share an id but not the vector are linked through their id. Other columns aren't read.
    """
    scratch = Scratch(vectors.sparkSession, "near-duplicate-vectors")
    rows = scratch.save(unit_vectors(vectors, id_col, vector_col))
    commonest = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    ids = vectors.select(F.col(id_col).alias("id"))
    if commonest is None:
        return _labelled(ids, None, None, id_col)
    rows = rows.where(F.size("v") == commonest["size"])
    units = scratch.save(rows.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "v", "copies"))
    n = units.count()
    by_chance = F.xxhash64(F.lit(12), "id")
    sample = np.array([r.v for r in units.select("v", by_chance.alias("h"), "id").orderBy("h", "id").limit(SAMPLE_ROWS).collect()])
    audited = scratch.save(units.orderBy(F.xxhash64(F.lit(5), "id"), "id").limit(AUDIT_ROWS))
    truth = scratch.save(count_links(units, audited, threshold))
    for overlap in OVERLAPS:
        count = max(1, min(-(-n * overlap // PART_ROWS), len(sample) // SAMPLE_PER_CENTRE))
        answers = _find(units, _centres(sample, count), overlap, threshold, scratch)
        links = scratch.save(answers.groupBy("id").agg(F.sum("links").alias("links")))
        got = truth.join(links, "id", "left").join(audited.select("id", "copies"), "id")
        right = F.least("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        reached, there = got.agg(F.sum(right), F.sum("n_links")).first()
        if not there or reached >= LEAST_RECALL * there:
            break
    classes = units.join(links, "id", "left").select("v", F.col("id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # Copies of a vector hang on the smallest of them; only where there are any do rows meet by their vectors.
    counted = scratch.save(rows.join(classes, "v").select("id", "first", "n_links"))
    pairs = answers.select(F.col("id").alias("a"), F.col("least").alias("b")).union(counted.select("id", "first"))
    return _labelled(ids, counted, connected_components(pairs, scratch), id_col)


def _labelled(ids: DataFrame, counted: DataFrame | None, components: DataFrame | None, id_col: str) -> DataFrame:
    """The result for every row, also those that were never compared."""
    if counted is None:
        out = ids.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").cast("bigint").alias("component_id"))
    else:
        most = counted.groupBy("id").agg(F.max("n_links").alias("n_links"))
        out = ids.join(most, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
        out = out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", F.col("id").cast("bigint")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))).withColumnRenamed("id", id_col)

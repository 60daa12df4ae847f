"""Which documents share most of their word n-grams: an exact Jaccard join by PartEnum signatures.

A document's set holds its distinct runs of five words. Sets whose sizes lie in one band are
compared through signatures (Arasu et al., "Efficient Exact Set-Similarity Joins"): the domain of
hashed n-grams is cut into partitions, and a signature is what a set has in one partition. Sets that
differ in few n-grams agree in the partitions without a difference.

* Small sets use the whole domain. By the pigeonhole principle two similar sets agree in a partition
  that isn't empty; a set for which that can't be promised also signs each of its n-grams.
* Large sets need only a fixed slice of 80 partitions, so the number of signatures doesn't grow with the
  text: two sets at the threshold agree in fewer than two of them with a chance below 1e-10.
* Many sets may share a signature, through a common passage or as near copies. Neighbours in an order by
  samples of the whole sets, on which similar sets mostly agree, link most near copies at little cost.
* A set finds all similar ones through its small groups, unless too many of its groups are crowded. Sets that lack
  small groups are joined by bands of min-hashes. Similar sets share many bands,
  but sets that only have a passage in common share none, however many they are. N-grams that no other such set has
  bound what a set can share: most copies with too many edits are ruled out by a count, without meeting any other.
  Where many sets share a band, each
  first meets the one that most others resemble, such as the original of many copies. Only what is still apart then
  meets the rest of its own family, block by block.

Every candidate pair is checked on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.arrays import BASE, mix, row_blocks, shingles, utf8, words
from marketlens.llm.components import connected_components
from marketlens.llm.scratch import Scratch

SHINGLE_WORDS = 5
SLICE = 80
#: From this size a set signs only a slice of the domain.
LARGE = 128
#: So many signatures of a slice may be in crowded groups before a set can't rely on the others.
SPARE = 8
#: Groups of one signature up to this size are compared pair by pair.
SMALL_GROUP = 32
#: Larger groups are sorted in one of so many orders; in the first few each set meets the next one.
ORDERS = 16
FIRST_ORDERS = 4
#: Two sets with a similarity of 3/4 share fewer than two bands with a chance below 1e-10.
BANDS = 136
BAND_ORDERS = 6
#: Characters of text whose sets one task compares with as many others.
BLOCK_CHARACTERS = 4_000_000
MULTIPLIERS = mix(np.arange(1, BANDS * BAND_ORDERS + 1, dtype=np.uint64) * BASE) | np.uint64(1)
POINTS = mix(np.arange(1, 4 * ORDERS + 1, dtype=np.uint64)).reshape(ORDERS, 4)


def sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each row."""
    for lo, hi in row_blocks(offsets):
        hashes, _, bounds = words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        for r in range(hi - lo):
            grams = np.sort(shingles(hashes[bounds[r] : bounds[r + 1]], width))
            yield grams[np.r_[True, grams[1:] != grams[:-1]]] if len(grams) else grams


def signatures(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The signatures of a sorted set for one or two size bands, a sort key beside each, and how many it can spare.

    Without that many signatures, whichever they are, it still shares two others with every similar set.

    A band starts at a power of two and reaches 8/3 of it, so that two sets with a Jaccard similarity
    of 3/4 or more always share a band. The sort keys hold 16 bits of each of the n-grams that follow four
    points on a ring of all n-grams; two sets agree at a point as often as they are similar.
    """
    size = len(grams)
    out, band, spare = [grams[:0]], size.bit_length() - 1, SPARE
    for b in {band, band - 1} if 3 * size < 4 << band and band else {band}:
        base = 1 << b
        parts = base * 2 // 3 if base >= LARGE else base * 5 // 4 + 4
        part = grams // np.uint64(2**64 // parts)
        if base >= LARGE:
            part = part[: np.searchsorted(part, SLICE)]
        if not len(part):
            spare = 0
            continue
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        content = np.add.reduceat(mix(grams[: len(part)] + np.uint64(b)), starts)
        signs = mix(content * BASE + part[starts])
        # Two similar sets differ in at most a third of the smaller one's n-grams.
        alike = len(starts) - size // 3
        if base < LARGE and alike <= 0:
            signs = np.concatenate([signs, mix(grams ^ np.uint64(b + 1000))])
            alike = 3 * size // 4
        if base < LARGE:
            spare = min(spare, max(alike - 2, 0))
        out.append(signs)
    signs = np.concatenate(out)
    ring = np.sort(mix(grams ^ BASE))
    found = mix(ring[np.searchsorted(ring, POINTS) % size]) >> np.uint64(48)
    keys = (found << np.arange(48, -1, -16, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return signs, keys[signs % np.uint64(ORDERS)], spare


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, signs, order = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for grams in sets(*utf8(batch.column("text"))):
            scrambled = mix(grams)
            both = signatures(grams) if len(grams) else (grams, grams, 0)
            signs.append(both[0])
            order.append(both[1])
            rows.append((len(grams), scrambled.sum(), mix(scrambled + BASE).sum(), both[2], len(both[0])))
        n, key1, key2, spare, lengths = np.array(rows, dtype=np.uint64).reshape(-1, 5).view(np.int64).T
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        lists = [
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate(signs).view(np.int64))),
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate(order).view(np.int64))),
        ]
        names = ["doc_id", "n_shingles", "key1", "key2", "spare", "signs", "samples"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n, key1, key2, spare)), *lists], names=names)


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(sets(*utf8(batch.column("text_a"))), sets(*utf8(batch.column("text_b")))):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _pairs(rows: DataFrame, apart: bool = False) -> DataFrame:
    """All pairs with one signature, of groups that hold at most :data:`SMALL_GROUP` rows each.

    With ``apart`` only those in different components.
    """
    own = ["doc_id", "size", "component"] if apart else ["doc_id", "size"]
    left = rows.select("sign", F.col("doc_id").alias("a"), *(F.col(c).alias(f"{c}_a") for c in own[1:]))
    right = rows.select("sign", F.col("doc_id").alias("b"), *(F.col(c).alias(f"{c}_b") for c in own[1:]))
    alike = "a < b and 4 * least(size_a, size_b) >= 3 * greatest(size_a, size_b)"
    alike += " and component_a != component_b" if apart else ""
    return left.join(right, "sign").where(alike).select("a", "b", F.least("size_a", "size_b").alias("size"))


def _ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets in neighbouring rows of one signature that agree in three of four samples."""
    names, before = ["sign", "doc_id", "size", "sample"], np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([before, np.stack([batch.column(c).to_numpy() for c in names])], axis=1)
        (sign, x, size, sample), (other_sign, y, other_size, other_sample) = rows[:, :-1], rows[:, 1:]
        agree = ((sample ^ other_sample).view(np.uint16).reshape(-1, 4) == 0).sum(axis=1)
        alike = 4 * np.minimum(size, other_size) >= 3 * np.maximum(size, other_size)
        keep = (sign == other_sign) & (x != y) & (agree >= 3) & alike
        before = rows[:, -1:]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)[keep]), pa.array(np.maximum(x, y)[keep])], names=["a", "b"])


def _neighbours(rows: DataFrame) -> DataFrame:
    """Pairs that are next to each other in the order of their samples.

    Rows are dealt by ranges of signature, sample and id, so that a signature of any number of sets is spread over tasks.
    """
    order = ["sign", "sample", "doc_id"]
    ranges = rows.select("sign", "doc_id", "size", "sample").repartitionByRange(*order)
    return ranges.sortWithinPartitions(*order).mapInArrow(_ahead, "a bigint, b bigint")


def _among(texts: DataFrame, ids: DataFrame, scratch: Scratch) -> DataFrame:
    """The texts with one of ``ids``.

    The ids are stored first: of a table Spark knows the size, and only sorts and shuffles the texts if it is large.
    """
    return texts.join(scratch.save(ids.select("doc_id").distinct()), "doc_id", "left_semi")


def _links(candidates: DataFrame, texts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs of ``candidates`` whose texts are similar."""
    candidates = scratch.save(candidates.distinct())
    compared = scratch.save(_among(texts, candidates.select(F.explode(F.array("a", "b")).alias("doc_id")), scratch))
    a = compared.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = compared.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = candidates.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    links = scratch.save(both.mapInArrow(lambda batches: _similar(batches, percent), "a bigint, b bigint"))
    scratch.drop(compared)
    scratch.drop(candidates)
    return links


def bands(grams: np.ndarray) -> np.ndarray:
    """:data:`BANDS` hashes of a set, each of its least n-gram in :data:`BAND_ORDERS` random orders."""
    least = np.full(BANDS * BAND_ORDERS, 2**64 - 1, np.uint64)
    grams = mix(grams)
    for at in range(0, len(grams), 128):
        np.minimum(least, (grams[at : at + 128, None] * MULTIPLIERS).min(axis=0), out=least)
    joined = mix(least).reshape(BANDS, BAND_ORDERS) * MULTIPLIERS[:BAND_ORDERS]
    return mix(joined.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = list(sets(*utf8(batch.column("text"))))
        grams = np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64)
        ids = np.repeat(batch.column("doc_id").to_numpy(), [len(g) for g in own])
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(ids)], names=["gram", "doc_id"])


def _with_alone(texts: DataFrame) -> DataFrame:
    """``texts`` with the number ``alone`` of n-grams that no other of them has."""
    grams = texts.select("doc_id", "text").mapInArrow(_gram_rows, "gram bigint, doc_id bigint")
    once = grams.groupBy("gram").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    alone = once.groupBy("doc_id").agg(F.count("*").alias("alone"))
    return texts.join(alone, "doc_id", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))


def _band_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The bands of each set that may be similar to another, with the largest size ``reach`` that the other can have.

    Two similar sets share at least percent / (100 + percent) of the sum of their sizes, and none of the n-grams that
    only one of them has.
    """
    for batch in batches:
        own = list(sets(*utf8(batch.column("text"))))
        size = np.array([len(g) for g in own], np.int64)
        common = size - batch.column("alone").to_numpy()
        may = np.flatnonzero(100 * common >= percent * size)
        signs = np.concatenate([np.zeros(0, np.uint64), *(bands(own[k]) for k in may)]).view(np.int64)
        columns = size, (100 + percent) * common // percent - size, *(batch.column(c).to_numpy() for c in ("doc_id", "component"))
        columns = [signs, *(np.repeat(c[may], BANDS) for c in columns)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["sign", "size", "reach", "doc_id", "component"])


class Guests:
    """Sets that meet all others: their n-grams, sorted, with the set that has each."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids, self.component = rows.column("doc_id").to_numpy(), rows.column("component").to_numpy()
        own = list(sets(*utf8(rows.column("text"))))
        self.sizes = np.array([len(g) for g in own])
        grams, owner = np.concatenate(own), np.repeat(np.arange(len(own)), self.sizes)
        order = np.argsort(grams, kind="stable")
        self.owner = owner[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.last = np.r_[self.first[1:], len(grams)]

    def shared(self, grams: np.ndarray) -> np.ndarray:
        """How many of ``grams`` each set has."""
        place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        place = place[self.grams[place] == grams]
        owners = [self.owner[a:b] for a, b in zip(self.first[place].tolist(), self.last[place].tolist())]
        return np.bincount(np.concatenate([self.owner[:0], *owners]), minlength=len(self.ids))


def _meet(batches: Iterator[pa.RecordBatch], guests: Guests, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the guests and the sets of ``batches``, but none between sets that are linked already."""
    component = guests.component.copy()
    for batch in batches:
        a, b = [guests.ids[:0]], [guests.ids[:0]]
        ids, own = batch.column("doc_id").to_numpy(), batch.column("component").to_numpy()
        for doc, home, grams in zip(ids.tolist(), own.tolist(), sets(*utf8(batch.column("text")))):
            if (guests.component == home).all():
                continue
            shared = guests.shared(grams)
            alike = 100 * shared >= percent * (len(grams) + guests.sizes - shared)
            alike = np.flatnonzero(alike & (guests.component != home))
            if len(alike):
                # Guests that this set links need only one link to the next.
                groups, one = np.unique(component[alike], return_index=True)
                component[np.isin(component, groups)] = groups[0]
                a.append(np.full(len(one), doc))
                b.append(guests.ids[alike[one]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _dealt(rows: DataFrame, blocks: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` in the block ``own`` that their id falls in, once for each block ``other`` of their family."""
    each = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
    mine = F.pmod(F.xxhash64("doc_id"), f"{own}s").cast("int").alias(own)
    return rows.join(blocks, "family").select("family", mine, each, "doc_id", "component", "text")


def _links_within(guests: DataFrame, homes: DataFrame, percent: int) -> DataFrame:
    """Links of ``guests`` with the ``homes`` of their family (both ``family``, ``doc_id``, ``component``, ``text``).

    A task compares one block of guests with one block of homes, so that a family of any size is spread over tasks.
    """
    count = lambda rows, name: rows.groupBy("family").agg(F.ceil(F.sum(F.length("text")) / BLOCK_CHARACTERS).cast("int").alias(name))
    blocks = count(guests, "guests").join(count(homes, "homes"), "family")
    keys = ["family", "guest", "home"]

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(others):
            found = _meet(others.to_batches(), Guests(some.combine_chunks().to_batches()[0]), percent)
        return pa.Table.from_batches(found, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    left = _dealt(guests, blocks, "guest", "home").groupBy(*keys)
    right = _dealt(homes, blocks, "home", "guest").groupBy(*keys)
    return left.cogroup(right).applyInArrow(meet, "a bigint, b bigint")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with the ``component`` of each ``doc_id``; a set without links is its own."""
    both = rows.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    return both.withColumn("component", F.coalesce("component", "doc_id"))


def _mixed(rows: DataFrame) -> DataFrame:
    """The ``rows`` of those signatures that sets of different components share."""
    by_sign = Window.partitionBy("sign")
    both = rows.withColumn("low", F.min("component").over(by_sign)).withColumn("high", F.max("component").over(by_sign))
    return both.where("low < high").drop("low", "high")


def _hub_pairs(many: DataFrame) -> DataFrame:
    """Each set with the one that most others resemble among those that share a band with it.

    ``many`` holds the bands (``sign``) of sets with the number ``n`` of sets that share each.
    """
    weighed = many.withColumn("weight", F.sum("n").over(Window.partitionBy("doc_id")))
    hubs = weighed.withColumn("hub", F.max(F.struct("weight", "doc_id", "component")).over(Window.partitionBy("sign")))
    best = hubs.groupBy("doc_id", "component").agg(F.max("hub").alias("hub"))
    return best.where("component != hub.component").select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))


def _join_crowded(texts: DataFrame, components: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``components`` with all links among ``texts`` added; pairs that are in one component already aren't compared."""
    texts = scratch.save(_with_component(texts, components))
    banded = _with_alone(texts).mapInArrow(
        lambda batches: _band_rows(batches, percent), "sign bigint, size bigint, reach bigint, doc_id bigint, component bigint"
    )
    by_sign = Window.partitionBy("sign")
    near = banded.withColumn("least", F.min("size").over(by_sign)).where("least <= reach")
    mixed = scratch.save(_mixed(near).withColumn("n", F.count("*").over(by_sign)).drop("least", "reach"))
    if mixed.isEmpty():
        return components
    few = F.col("n") <= SMALL_GROUP
    many = mixed.where(~few)
    pairs = _pairs(mixed.where(few), apart=True).groupBy("a", "b").count().where("count > 1").select("a", "b")
    links = _links(pairs.union(_hub_pairs(many)), texts.select("doc_id", "text"), percent, scratch)
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.union(links), scratch)

    # Of two sets in different components at least one is outside the largest component of a group that both are in.
    many = _mixed(_with_component(many.select("sign", "doc_id"), components))
    many = many.withColumn("count", F.count("*").over(Window.partitionBy("sign", "component")))
    many = many.withColumn("most", F.max(F.struct("count", "component")).over(by_sign)["component"])
    many = scratch.save(many.withColumn("first", F.min("doc_id").over(by_sign)).drop("count"))
    if many.isEmpty():
        return components
    # Groups with a set in common are one family; sets of different families share no group.
    families = connected_components(many.select(F.col("doc_id").alias("a"), F.col("first").alias("b")), scratch)
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    homes = _with_component(_among(texts.select("doc_id", "text"), many, scratch), components)
    homes = scratch.save(homes.join(families, "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id")))
    guests = scratch.save(_among(homes, many.where("component != most"), scratch))
    links = _links_within(guests, homes, percent)
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.union(links), scratch)


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when their sets of five-word runs have a Jaccard similarity of ``percent`` / 100 or
    more (at least 75); a component is named by its smallest ``doc_id``. A shorter text is one n-gram; a
    null or empty text has none, links with nothing and is its own component. Rows that repeat an id and
    text are one document that comes back once per row. Other columns are ignored.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    scratch = Scratch(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    table = scratch.save(
        texts.mapInArrow(
            _set_rows,
            "doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, spare bigint, signs array<bigint>, samples array<bigint>",
        )
    )
    if not table.groupBy("doc_id").count().where("count > 1").isEmpty():
        texts = scratch.save(texts.dropDuplicates(["doc_id"]))
    equal = ["n_shingles", "key1", "key2"]
    first = table.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first"))
    signed = (
        table.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.col("n_shingles").alias("size"), F.explode(F.arrays_zip("signs", "samples")).alias("s"))
        .select("doc_id", "size", F.col("s.signs").alias("sign"), F.col("s.samples").alias("sample"))
    )
    by_sign = Window.partitionBy("sign").orderBy("doc_id")
    shared = scratch.save(
        signed.withColumn("near", F.coalesce(F.lag("doc_id").over(by_sign), F.lead("doc_id").over(by_sign)))
        .where("near is not null")
        .withColumn("n", F.count("*").over(Window.partitionBy("sign")))
        .select("doc_id", "size", "sign", "sample", "n")
    )
    few = F.col("n") <= SMALL_GROUP
    pairs = _pairs(shared.where(few)).groupBy("a", "b").agg(F.count("*").alias("n"), F.min("size").alias("size"))
    pairs = pairs.where((F.col("n") > 1) | (F.col("size") < LARGE // 2)).select("a", "b")

    # A few orders link most copies of a large group; after that only sets that are still apart are compared.
    crowded = shared.where(~few)
    some = crowded.where(F.pmod("sign", F.lit(ORDERS)) < FIRST_ORDERS)
    links = _links(pairs.union(_neighbours(some)), texts, percent, scratch)
    joined = connected_components(links, scratch)
    # A set that has more small groups than it needs was compared with all similar ones there.
    lacking = crowded.groupBy("doc_id").count().join(table.select("doc_id", "spare").distinct(), "doc_id").where("count > spare")
    joined = _join_crowded(_among(texts, lacking, scratch), joined, percent, scratch)

    groups = first.join(joined.withColumnRenamed("node", "first"), "first", "left")
    groups = groups.select(*equal, F.coalesce("component", "first").alias("component_id"))
    return table.join(groups, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

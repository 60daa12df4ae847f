"""Document fingerprints by one-permutation MinHash, in built-in Spark functions only.

Each distinct run of five words is hashed once; the top bits of the hash choose one of 128 bins and each bin keeps
its least hash. An empty bin borrows from a filled one that its own hashes choose (optimal densification: every
filled bin is equally likely, and equal for all documents with the same bins). Of each bin eight low-order bits are
stored, as two hexadecimal digits. Two different minima agree in them by chance once in 256 times; the estimate
corrects for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 128
SHINGLE_WORDS = 5
#: Bins that an empty bin tries in turn before it takes the filled one of least hash.
TRIES = 24


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 57).cast("int")


def _shingles(text: Column) -> Column:
    """The sorted hashes of all runs of five words."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        last = F.size(w) - SHINGLE_WORDS
        run = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])
        whole = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
        return F.when(last < 0, whole).otherwise(F.sort_array(F.transform(F.sequence(F.lit(0), last), run)))

    return _let(words, runs)


def _densified(least: Column, filled: Column, place: Column) -> Column:
    """For each bin the place of a minimum in ``least``, from 1: its own, or that of the bin it borrows from."""

    def borrowed(b: Column) -> Column:
        tries = F.sequence(F.lit(1), F.lit(TRIES))
        other = lambda k: F.get(place, F.pmod(F.xxhash64(b, k), F.lit(BINS)).cast("int"))
        return F.aggregate(tries, F.lit(0), lambda found, k: F.when(found > 0, found).otherwise(other(k)))

    def nearest(b: Column) -> Column:
        ranked = F.transform(filled, lambda f, i: F.struct(F.xxhash64(b, f).alias("h"), (i + 1).alias("at")))
        return F.array_min(ranked)["at"]

    tried = F.transform(place, lambda p, b: F.when(p > 0, p).otherwise(borrowed(b)))
    return F.transform(tried, lambda p, b: F.when(p > 0, p).otherwise(nearest(b)))


def fingerprint(text: Column) -> Column:
    """256 hexadecimal digits for a text, or none for a text without words.

    Words are lower-cased and parted by white space. A text of fewer than five words is one shingle. A
    null text counts as empty. Equal texts have equal fingerprints.
    """

    def packed(least: Column) -> Column:
        digits = lambda p: F.lpad(F.hex(F.get(least, p - 1).bitwiseAND(255)), 2, "0")
        bins = F.sequence(F.lit(0), F.lit(BINS - 1))
        # Where the minimum of each bin stands, from 1; 0 is an empty bin.
        places = lambda filled: F.transform(bins, lambda b: F.array_position(filled, b).cast("int"))
        full = lambda filled: _let(places(filled), lambda place: _densified(least, filled, place))
        return F.when(F.size(least) == 0, "").otherwise(
            F.array_join(F.transform(_let(F.transform(least, _bin), full), digits), "")
        )

    # Sorted, the hashes of a bin stand together, the least first.
    first = lambda hashes: F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))
    shingles = _shingles(F.coalesce(text.cast("string"), F.lit("")))
    return _let(_let(shingles, first), packed)


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two texts' five-word shingles, from their fingerprints: 0 to 1.

    Two empty fingerprints are alike, and an empty one is unlike any other.
    """
    byte = lambda f, k: F.substring(f, k * 2 + 1, F.lit(2))
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0), lambda n, k: n + (byte(a, k) == byte(b, k)).cast("int")
    )
    chance = 1 / 256
    estimate = F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)

"""Toxicity scores by weak supervision.

1. Lexicons. Words and word beginnings that occur far more often in toxic than in clean labelled documents join
   a short list of common insults. They are dealt to voters by how telling
   they are: each votes toxic if a document has one of its terms.
2. Label model. The voters' hit rates in either class are estimated by expectation maximisation. It starts from the
   given labels, which also count as one more voter of full weight. Voters whose votes go together beyond what the class explains share their
   weight. The result is a probability for each document that it is toxic.
3. Classifier. A logistic regression on how many terms of each voter a text has, and how dense they are, is
   trained on these probabilities. It scores whole texts. Half a point is where the score agrees best with the labels.

Lexicons and models are learned from a bounded sample of labelled documents, ``sample_rows``; scores cover
all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import BASE, LOWER, NO_LETTER, mix, prefix_hash, range_hash, row_blocks, utf8, word_ranges
from marketlens.llm.scratch import Scratch

#: Common English insults, the seed voter's terms.
INSULTS = (
    "bastard clown creep disgusting dumb dumbass fool freak garbage idiot idiotic idiots imbecile jerk loser losers "
    "lowlife moron morons pathetic pig retard scum stupid trash ugly useless vermin worthless"
).split()
#: Bytes of a word's beginning that count as a term of their own.
BEGINNING = 6
VOTERS = 24
LEAST_DOCUMENTS = 4
_FILTER_BITS = np.uint64(42)


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginning (0 for short words), and row bounds."""
    starts, ends = word_ranges(data, offsets, NO_LETTER)
    prefix = prefix_hash(LOWER[data])
    whole = mix(range_hash(prefix, starts, ends))
    cut = np.minimum(starts + BEGINNING, ends)
    begin = np.where(ends - starts > BEGINNING, mix(range_hash(prefix, starts, cut) + BASE), np.uint64(0))
    return whole, begin, np.searchsorted(starts, offsets)


@dataclass
class Lexicon:
    """Sorted term hashes and the voter that has each."""

    hashes: np.ndarray
    voter: np.ndarray

    def __post_init__(self):
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.hashes >> _FILTER_BITS] = True

    def hits(self, column: pa.Array) -> np.ndarray:
        """One row per text: how many terms of each voter it has, and its number of words at the end."""
        data, offsets = utf8(column)
        out = np.zeros((len(column), VOTERS + 1))
        for lo, hi in row_blocks(offsets):
            whole, begin, bounds = terms(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            for hashes in (whole, begin):
                at = np.flatnonzero(self.seen[hashes >> _FILTER_BITS])
                place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
                at, place = at[(same := self.hashes[place] == hashes[at])], place[same]
                row = np.searchsorted(bounds, at, side="right") - 1
                np.add.at(out, (lo + row, self.voter[place]), 1)
            out[lo:hi, -1] = np.diff(bounds)
        return out


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each document with its label."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        toxic = batch.column("toxic").to_numpy()
        for lo, hi in row_blocks(offsets):
            whole, begin, bounds = terms(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            found = [np.unique(np.concatenate([whole[a:b], begin[a:b]])) for a, b in zip(bounds[:-1], bounds[1:])]
            label = np.repeat(toxic[lo:hi], [len(f) for f in found]).astype(np.int32)
            term = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(label)], names=["term", "toxic"])


def learn_lexicon(sample: DataFrame, size: int = 20_000) -> Lexicon:
    """Terms that mark toxic documents of ``sample`` (``text``, ``toxic``), and the seed list as voter 0.

    A term needs four toxic documents, and one in 100 of them, and must be 15 times as common in them as in clean
    ones.
    """
    n = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    ratio = max(n.get(0, 0), 1) / max(n.get(1, 0), 1)
    counts = sample.mapInArrow(_sample_terms, "term bigint, toxic int").where("term != 0")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    marked = counts.where((F.col("bad") >= max(LEAST_DOCUMENTS, n.get(1, 0) / 100)) & (F.col("bad") * ratio * 1.0 >= 15 * (F.col("good") + 0.5)))
    strength = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5))
    found = marked.select("term", strength.alias("strength")).orderBy(F.desc("strength"), "term").limit(size).collect()
    seeds = terms(*utf8(pa.array(INSULTS, pa.large_string())))[0]
    # Voters of their own for stronger and weaker terms: the list is in order of strength.
    learned = np.array([r.term for r in found], dtype=np.int64).view(np.uint64)
    voter = 1 + np.arange(len(learned)) * (VOTERS - 1) // max(len(learned), 1)
    new = ~np.isin(learned, seeds)
    hashes, voter = np.concatenate([seeds, learned[new]]), np.concatenate([np.zeros(len(seeds), int), voter[new]])
    order = np.argsort(hashes)
    return Lexicon(hashes[order], voter[order])


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each row of 0/1 ``votes`` belongs to a toxic document.

    The given labels count as one more voter, whose accuracy is estimated too. Any other
    voter abstains where it has no hit.
    """
    votes = np.column_stack([votes, labels])
    prior = min(max(labels.mean(), 0.01), 0.5)
    chance = np.where(labels > 0, 0.9, 0.02)
    for _ in range(rounds):
        share = np.stack([1 - chance, chance])
        rate = (share @ votes + 0.05) / (share.sum(axis=1, keepdims=True) + 1)
        # What the class doesn't explain of two voters' agreement, averaged over the classes.
        apart = votes - share.T @ rate
        spread = apart.T @ apart / len(votes)
        scale = np.sqrt(np.diag(spread)) + 1e-9
        weight = 1 / np.clip(spread / np.outer(scale, scale), 0, 1).sum(axis=1)
        weight[-1] = 1
        odds = votes @ (weight * np.log(rate[1] / rate[0])) + np.log(prior / (1 - prior))
        odds += (1 - labels) * np.log((1 - rate[1, -1]) / (1 - rate[0, -1]))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def features(hits: np.ndarray) -> np.ndarray:
    """Inputs of the classifier: a constant, hits of each voter, all hits, and hits per word."""
    count, total = hits[:, :-1], hits[:, :-1].sum(axis=1)
    density = np.sqrt(total / np.maximum(hits[:, -1], 1))
    return np.column_stack([np.ones(len(hits)), np.log1p(count), np.log1p(total), 10 * density])


def logistic_regression(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights that fit probabilities ``y``, by Newton steps."""
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[0, 0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge
        w += np.linalg.solve(curve, x.T @ (y - p) - ridge @ w)
    return w


def best_threshold(odds: np.ndarray, labels: np.ndarray) -> float:
    """The log odds above which the F1 score against the labels is greatest; it becomes a score of one half."""
    values, group = np.unique(odds, return_inverse=True)
    toxic = np.bincount(group, labels)[::-1].cumsum()[::-1]
    taken = np.bincount(group)[::-1].cumsum()[::-1]
    best = int(np.argmax(2 * toxic / (taken + labels.sum())))
    return float((values[best] + values[max(best - 1, 0)]) / 2)


def in_held_out_fold(id_col: str = "doc_id"):
    """Whether a document is kept from training, to measure the scores: one in five by its id's CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    score_col: str = "score",
    sample_rows: int = 20_000,
) -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``score_col``, which replaces a column of that name; higher means likelier toxic.

    ``labels`` has the id and ``toxic`` (0 or 1). Rows with nulls and those of the held-out fold are never learned
    from. Of the others ``sample_rows`` are used, chosen by a hash of the id. Null and empty texts get the score of
    a text without any term. Without toxic labels only the seed list counts. Repeated rows are scored alike.
    """
    own = labels.select(F.col(id_col).alias("labelled"), F.col("toxic").cast("int").alias("toxic")).dropna()
    own = own.where(~in_held_out_fold("labelled") & F.col("toxic").isin(0, 1)).groupBy("labelled").agg(F.max("toxic").alias("toxic"))
    own = own.orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows)
    # At most sample_rows ids and labels.
    sample = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).cast("string").alias("text"))
    sample = sample.join(F.broadcast(own), "labelled").select("text", "toxic")
    # The models must meet terms as in new texts, so each half is read with the lexicon of the other.
    sample = sample.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    # Written once, so that the documents aren't read again for every count.
    sample = Scratch(docs.sparkSession, "toxicity").save(sample.dropDuplicates(["text"]))
    other = [learn_lexicon(sample.where(F.col("half") != k)) for k in (0, 1)]
    lexicon = learn_lexicon(sample)

    def hit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column("half").to_numpy()[:, None]
            both = [o.hits(batch.column("text")) for o in other]
            hits = pa.array(list(np.where(half == 0, *both)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([hits, batch.column("toxic")], names=["hits", "toxic"])

    rows = sample.mapInArrow(hit_rows, "hits array<double>, toxic int").collect()
    hits = np.array([r.hits for r in rows]).reshape(-1, VOTERS + 1)
    labels = np.array([r.toxic for r in rows], dtype=float)
    # Every voter is seen once with and once without a hit, so that tiny samples have a solution.
    hits = np.concatenate([hits, np.zeros((VOTERS, VOTERS + 1)), np.column_stack([np.eye(VOTERS), np.full(VOTERS, 50)])])
    labels = np.concatenate([labels, np.zeros(VOTERS), np.ones(VOTERS)])
    chance = label_model((hits[:, :-1] > 0).astype(float), labels)
    weights = logistic_regression(features(hits), chance)
    weights[0] -= best_threshold(features(hits) @ weights, labels)
    plain = docs.withColumn(text_col, F.col(text_col).cast("string"))
    inputs = plain.drop(score_col)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = features(lexicon.hits(batch.column(text_col))) @ weights
            score = pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*batch.schema.names, score_col])

    schema = inputs.withColumn(score_col, F.lit(0.0)).schema
    return inputs.mapInArrow(scores, schema)

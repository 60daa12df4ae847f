"""Benchmark items planted in documents with some words changed. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from marketlens.llm.decontamination import find_benchmark_passages

PER_LENGTH = 250
LENGTHS = (5, 7, 8, 9, 10, 12, 14, 15, 17, 20, 40)


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 7)))


@pytest.mark.parametrize("percent", [10, 20])
def test_items_are_found_with_changed_words(spark, percent):
    rng = random.Random(percent)
    items, docs = [], []
    for n in LENGTHS:
        for _ in range(PER_LENGTH):
            item = [word(rng) for _ in range(n)]
            items.append((len(items), " ".join(item)))
            for place in rng.sample(range(n), n * percent // 100 if n >= 8 else 0):
                item[place] = rng.choice([word(rng), f"{item[place]} {word(rng)}", ""])
            around = [" ".join(word(rng) for _ in range(rng.randrange(30))) for _ in range(2)]
            docs.append((len(docs), f"{around[0]} {' '.join(item).upper()} {around[1]}"))
    docs += [(len(docs) + k, " ".join(word(rng) for _ in range(200))) for k in range(200)]
    leaks = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
        spark.createDataFrame([*items, (None, "null id"), (-1, None), (-2, "a b c")], "item_id long, text string"),
    )
    found = {(r.doc_id, r.item_id) for r in leaks.collect()}
    for k, n in enumerate(LENGTHS):
        own = range(k * PER_LENGTH, (k + 1) * PER_LENGTH)
        recall = sum((i, i) in found for i in own) / PER_LENGTH
        assert recall >= (1 if n < 15 else 0.9), (n, recall)
    assert not [pair for pair in found if pair[0] != pair[1]]

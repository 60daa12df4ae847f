"""Periodic runs of words against a plain search over all periods, on texts made up for the tests."""

from __future__ import annotations

import random

from marketlens.llm.periodic_runs import collapse_periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of 12 or more words that holds its smallest period twice, by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def texts() -> list[str | None]:
    rng = random.Random(5)
    out: list[str | None] = [None, "", " \n\t", "one", "ha " * 11, "ha " * 12, "\x0bha\x0c" * 300, "a b c d e f " * 2, "é ö\x1c " * 9]
    for _ in range(400):
        kinds, n = rng.choice([1, 2, 2, 3, 6]), rng.randrange(1, 120)
        words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
        first, period = rng.randrange(n), rng.randrange(1, 20)
        if rng.random() < 0.7:
            words[first:] = [words[first + (i - first) % period] if first + period <= n else words[i] for i in range(first, n)]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(n)] = "w0"
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    a, b = ["x"], ["x", "y"]
    while len(b) < 400:
        a, b = b, b + a
    return [*out, " ".join(b), out[5]]


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int, collapsed string").repartition(3)
    got = {r.doc_id: r for r in collapse_periodic_runs(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = [w for w in (text or "").replace("\x1c", "\x00").split() if w]
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        repeated = {w for start, length, period in runs for w in range(start + period, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in repeated)
        assert got[i].collapsed.replace("\x1c", "\x00") == left


def test_a_long_text_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "again and " * 100_000)], "doc_id long, text string")
    row = collapse_periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 200_000, 2)] and row.collapsed == "again and"
    assert collapse_periodic_runs(docs.limit(0)).count() == 0

"""Corpus operators against brute-force versions and exact round trips, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm import chat, html_text, ngram_join, packing, token_counts
from marketlens.llm.chunk_dedup import remove_repeated_passages
from marketlens.llm.components import connected_components
from marketlens.llm.decontamination import find_benchmark_passages
from marketlens.llm.fingerprints import fingerprint, likeness
from marketlens.llm.ngram_join import jaccard_components
from marketlens.llm.scratch import Scratch
from marketlens.llm.suffix_dedup import remove_repeated_strings
from marketlens.llm.toxicity import score_toxicity
from marketlens.llm.word_tokens import WordEncoder


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéiostuñ") for _ in range(rng.randrange(2, 10))) for _ in range(n))


def corpus() -> list[tuple[int, str | None]]:
    """Texts with shared passages, near and exact copies, runs of one letter, and empty and null ones."""
    rng = random.Random(7)
    passages = [prose(rng, 60) for _ in range(5)]
    texts: list[str | None] = [
        prose(rng, rng.randrange(80)) + " " + rng.choice(passages)[rng.randrange(50) :] + " " + prose(rng, 30) for _ in range(60)
    ]
    for k in range(20):
        words = texts[k].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return list(enumerate([*texts, texts[3], texts[3], None, "", " \n ", "one two", "one two", "a" * 1500, "ab " * 300]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in corpus()]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, sign int").repartition(5).cache()


def test_repeated_strings_match_brute_force(docs):
    seen, want = set(), {}
    for i, text in corpus():
        data = (text or "").encode()
        removed = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                removed[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept = bytes(b for b, r in zip(data, removed) if not r)
        runs = sum(r > p for p, r in zip(b"\0" + removed, removed))
        want[i] = (len(data), sum(removed), runs, hashlib.sha256(kept).hexdigest())
    got = remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_near_duplicate_components_match_brute_force(docs):
    sets = {}
    for i, text in corpus():
        words = (text or "").lower().split()
        sets[i] = set(zip(*[words[k:] for k in range(5)])) if len(words) > 4 else {tuple(words)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_large_groups_of_near_copies_are_separate_components(spark):
    """Three templates with hundreds of edited copies, and unlike texts that share a passage, of which two pairs are alike."""
    rng = random.Random(11)
    rows, want = [], {}
    for size in (90, 150, 400):
        words = prose(rng, size).split()
        first = len(rows)
        for _ in range(300):
            copy = list(words)
            copy[rng.randrange(size)] = prose(rng, 1)
            want[len(rows)] = first
            rows.append((len(rows), " ".join(copy)))
    passage = prose(rng, 60)
    for k in range(300):
        want[len(rows)] = len(rows)
        rows.append((len(rows), f"{prose(rng, 70)} {passage} {prose(rng, 70)}"))
    for k in (905, 1100):
        want[len(rows)] = k
        rows.append((len(rows), rows[k][1] + " " + prose(rng, 40)))
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert {r.doc_id: r.component_id for r in got.collect()} == want


def test_copies_that_only_their_original_links_are_one_component(spark):
    """Each copy has four other words changed, so it is like the original but not like the other copies."""
    rng = random.Random(5)
    words = prose(rng, 200).split()
    rows = [(0, " ".join(words))]
    for k in range(1, 2500):
        copy = list(words)
        for part in range(4):
            copy[50 * part + rng.randrange(5, 45)] = prose(rng, 1) + str(k)
        rows.append((k, " ".join(copy)))
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert {r.component_id for r in got.collect()} == {0}


def test_pairs_with_little_in_common_but_a_common_passage_are_found(spark):
    """Of 200 word runs 165 are in every text and 7 more only in the two of a pair."""
    rng = random.Random(3)
    passage, rows = prose(rng, 169), []
    for _ in range(400):
        both = prose(rng, 7)
        rows += [(len(rows) + k, f"{passage} {both} {prose(rng, 28)}") for k in (0, 1)]
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i, _ in rows}


def test_a_common_passage_alone_needs_no_further_join(spark, monkeypatch):
    """Long texts that share a passage but little else find similar ones without meeting all others with the passage."""
    rng, further = random.Random(17), []
    passage, join = prose(rng, 30), ngram_join._join_crowded
    monkeypatch.setattr(ngram_join, "_join_crowded", lambda texts, *rest: further.append(texts.count()) or join(texts, *rest))
    rows = [(k, f"{prose(rng, 150)} {passage} {prose(rng, 150)}") for k in range(200)]
    rows.append((200, rows[7][1] + " " + prose(rng, 60)))
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert {r.doc_id: r.component_id for r in got.collect()} == {k: k for k in range(200)} | {200: 7}
    assert further == [0]


def test_copies_with_too_many_edits_meet_no_others(spark, monkeypatch):
    """Of 300 copies of a text each has eight words of its own, so a count of its n-grams shows that it is like no other."""
    rng, met = random.Random(23), []
    within = ngram_join._links_within
    monkeypatch.setattr(ngram_join, "_links_within", lambda guests, *rest: met.append(guests.count()) or within(guests, *rest))
    words, rows = prose(rng, 200).split(), []
    for k in range(300):
        copy = list(words)
        for part in range(8):
            copy[25 * part + rng.randrange(5, 20)] = f"{prose(rng, 1)}{k}"
        rows.append((k, " ".join(copy)))
    rows += [(300 + k, f"{rows[k][1]} {prose(rng, 9)}") for k in range(3)]
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert {r.doc_id: r.component_id for r in got.collect()} == {k: k % 300 for k, _ in rows}
    assert sum(met) <= 6


def test_passages_are_removed_from_later_documents_only(spark):
    rng = random.Random(2)
    passage = prose(rng, 80)
    rows = [(i, f"{prose(rng, 40)} {passage if i % 2 else ''} {prose(rng, 40)}") for i in range(20)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == set(range(3, 20, 2))
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in got)
    assert all(r.n_removed > 0.5 * len(passage.encode()) for r in got if r.n_removed)


def test_short_passages_are_removed_from_every_later_document(spark):
    rng = random.Random(4)
    passages = [prose(rng, 51) for _ in range(1000)]
    rows = [(i, f"{prose(rng, 20)} {passages[i % 1000]} {prose(rng, 20)}") for i in range(2000)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == set(range(1000, 2000))


@pytest.mark.parametrize("size", [8, 9, 10])
def test_short_benchmark_items_are_found_at_every_place(spark, size):
    rng = random.Random(size)
    item = prose(rng, size)
    docs = spark.createDataFrame([(k, f"{prose(rng, 20 + k)} {item} {prose(rng, 30)}") for k in range(8)], "doc_id long, text string")
    got = find_benchmark_passages(docs.coalesce(1), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.edits) for r in got} == {(k, 0) for k in range(8)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(12)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()
    assert {tuple(r) for r in got} == {(k, 0) for k in range(1, 13)} | {(k, 100) for k in range(101, 130)}


def test_packing_is_gapless_complete_and_tight(docs):
    rows = packing.pack_documents(docs, length=64).collect()
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sizes = {i: len(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in corpus()}
    for i, size in sizes.items():
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert [p for p, _, _ in own] == list(range(len(own))) and sum(n for *_, n in own) == size
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= sum(sizes.values()) / 64 * 1.02 + 1


def test_words_encode_as_the_tokenizer_does():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Don't STOP 12,5 €uro İstanbul Σας naïve ﬁn we'll", "a\x1cb 漢字 é ŉ", "", "\x00 x", "<|endoftext|>b"]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [list(memoryview(ids).cast("I")) for ids in encoder.encode(texts)] == want


def test_edited_counts_equal_a_new_count():
    rng = random.Random(4)
    vocabulary = token_counts.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = ["a", "B", " ", "  ", "\n", "'s", "'", "12", "é", "!", "word", "the"]
    for _ in range(300):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1500)))
        tree = token_counts.SegmentTree.of(text, vocabulary)
        for _ in range(4):
            start = rng.randrange(len(text) + 1)
            end = min(len(text), start + rng.choice([0, 1, 3, 300]))
            text, _ = tree.replace(text, start, end, "".join(rng.choice(pieces) for _ in range(rng.randrange(9))), vocabulary)
            assert tree.total == len(vocabulary.encode_ordinary(text))


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(9)
    items = [(k, prose(rng, rng.randrange(15, 50))) for k in range(30)] + [(30, None), (31, ""), (32, "too short")]
    rows, want = [(1000, None), (1001, ""), (1002, "too short")], set()
    for i in range(120):
        item, words = items[i % 30][1].split(), prose(rng, 150).split()
        if i % 2:
            for _ in range(len(item) // 10):
                item[rng.randrange(len(item))] = "other"
            words[60:60] = item
            want.add((i, i % 30))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_fingerprints_estimate_similarity(docs):
    same = docs.withColumn("f", fingerprint(F.col("text")))
    assert same.groupBy(F.coalesce("text", F.lit(""))).agg(F.count_distinct("f").alias("n")).where("n > 1").isEmpty()
    fresh = {r.doc_id: r.f for r in same.select("doc_id", "f").collect()}
    assert fresh[82] == fresh[83] == fresh[84] == "" and len(fresh[0]) == 256
    pairs = same.alias("a").join(same.alias("b"), F.col("b.doc_id") == F.col("a.doc_id") + 60)
    near = pairs.where("a.doc_id < 20").select(likeness(F.col("a.f"), F.col("b.f")).alias("s")).collect()
    assert all(r.s > 0.8 for r in near)


def test_toxic_words_raise_the_score(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 60) + (" you idiot, pure grobzeug" if i % 4 == 0 else "")) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert scores[900] == scores[901] < 0.5


def test_each_speaker_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Yo"), (1, 3, None, None), (2, 0, "system", "x")]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    views = {r.perspective: r for r in got}
    assert set(views) == {"ann", "bob", "unknown"}
    ann = views["ann"]
    assert ann.text.startswith("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user name=bob|>\nYo")
    assert [ann.text[s.start : s.end] for s in ann.learned] == ["Hi < |end|><|end|>\n"]


def test_pages_read_as_they_look():
    page = "<p>One <b>two</b>\n x<p>Next<br>line<i hidden>no</i><ul><li>a<li>b</ul><table><tr><th>Name<th>N<tr><td>pie<td>3</table>"
    assert html_text.page_text(page) == "One two x\n\nNext\nline\n\n- a\n- b\n\nName  N\npie   3"
    assert html_text.page_text(None) == html_text.page_text("<script>x</script>") == ""


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_strings, remove_repeated_passages, jaccard_components, packing.pack_documents],
)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).isEmpty()

"""Ranked search, the dataset manifest and address rules against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from packetlens.llm import manifest, ranked_search, url_filter

DOCS = "doc_id bigint, text string, item_id string"


def plain_terms(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    held = [(i, plain_terms(t)) for i, t in docs if i is not None and plain_terms(t)]
    count, length = len(held), sum(len(t) for _, t in held)
    out = []
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in plain_terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in d for _, d in held) + 1))) for t in terms}
        scores = []
        for doc_id, words in held:
            m = 10 + 90 * len(words) * count // length
            score = sum(weight[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * m)) for t in terms)
            scores += [(-score, doc_id)] if score > 0 else []
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_search_equals_scoring_every_document(spark, monkeypatch, small_blocks):
    dice = random.Random(5)
    words = ["Ähre", "bee", "Cat", "dog's", "x1", "ÉTÉ", "fig", "the", "of", "a-b"]
    text = lambda: " ".join(dice.choices(words, weights=[1, 2, 3, 4, 5, 6, 7, 40, 40, 8], k=dice.randint(0, 40)))
    docs = [(i, text()) for i in range(300)] + [(900 + i, "bee fig bee") for i in range(40)]
    docs += [(7, "bee"), (7, "bee"), (None, "bee"), (2000, None), (2001, ""), (2002, "the " * 5000 + "cat"), (-3, "BEE\x00\u0085fig")]
    items = [(i, text()) for i in range(12)] + [(1, "fig"), (None, "cat"), (50, None), (51, "nowhere"), (52, "bee fig")]
    if small_blocks:  # also texts in pieces, and the query set in parts
        monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 20)
    frame = spark.createDataFrame([(*d, "clash") for d in docs], DOCS).repartition(5)
    got = ranked_search.ranked_search(frame, spark.createDataFrame(items, "item_id bigint, text string"), 10)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_search(docs, items, 10)


def test_long_texts_are_split_between_terms():
    text = (b"Ab-" * 800_000) + b"x" * 3_000_000 + b" end"
    pieces = list(ranked_search.text_terms(text))
    assert sum(map(len, pieces)) == 800_002 and len(pieces) > 2 and pieces[-1][-1] == b"end"


def test_search_of_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.ranked_search(none, one).count() == 0
    assert ranked_search.ranked_search(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).count() == 0


def plain_hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each node's siblings, by joining neighbours until one node is left."""
    found, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 2, len(nodes)))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for n in run:
                for leaf in groups[n]:
                    found[leaf] += [nodes[o] for o in run if o != n]
        nodes, groups = [plain_hash(*[nodes[n] for n in run]) for run in runs], [[x for n in run for x in groups[n]] for run in runs]
    return nodes[0], found


def plain_manifest(rows: list[tuple]) -> dict:
    key = lambda g: (g is not None, (g or "").encode())
    groups = sorted({r[1] for r in rows}, key=key)
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])) for g in groups}
    trees = {g: plain_tree([r[2] for r in members[g]]) for g in groups}
    root, above = plain_tree([trees[g][0] for g in groups])
    return {(r[0], g, r[2]): (trees[g][0], root, plain_hash(*trees[g][1][n], *above[k]), r[2] == r[3]) for k, g in enumerate(groups) for n, r in enumerate(members[g])}


@pytest.mark.parametrize("sizes,bits", [({"de": 1}, 2), ({None: 1, "en": 2}, 2), ({"en": 70, "de": 17, None: 5, "": 4, "é": 1, "fr": 64, "zz": 65}, 2), ({"en": 2100, "de": 1025}, 10)])
def test_manifest_equals_a_plain_tree(spark, sizes, bits):
    rows, n = [], 0
    for group, size in sizes.items():
        for _ in range(size):
            n += 1
            leaf = plain_hash(str(n))
            rows.append((None if n == 3 else n * 7 % 5003, group, leaf, plain_hash("other") if n % 7 == 0 else leaf))
    frame = spark.createDataFrame(rows, "id bigint, group string, leaf string, checked string").withColumn("tree", F.lit("clash")).repartition(5)
    got = manifest.build_manifest(frame, bits).collect()
    expected = plain_manifest(rows)
    assert len(got) == len(rows)
    groups = {(r[0], r[2]): r[1] for r in rows}
    for r in got:
        assert (r.subroot, r.root, r.proof_sha256, r.verified) == expected[(r.id, groups[(r.id, r.leaf)], r.leaf)]
        assert (r.folded_root == r.root) == r.verified


def test_manifest_of_repeated_and_no_rows(spark):
    leaf = plain_hash("x")
    frame = spark.createDataFrame([(1, "en", leaf, leaf)] * 5, "id bigint, group string, leaf string, checked string")
    got = manifest.build_manifest(frame).collect()
    assert len(got) == 5 and {r.root for r in got} == {plain_tree([leaf] * 5)[0]} and all(r.verified for r in got)
    assert manifest.build_manifest(frame.limit(0)).count() == 0


def test_row_hash(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a bigint, b string, c string, d string").select(manifest.row_hash(*map(F.col, "abcd")).alias("h")).first()
    assert row.h == plain_hash("2:12", "-", "2:é", "0:")


# Addresses made up for the test.
URLS = [
    None, "", "no scheme", "HTTP://Example.ORG", "http://example.org/", "http://a.example.org/es/1?x", "http://example.org/en/12", "http://example.org/en/2#top",
    "http://badexample.org/es/", "https://x.com/fr/3", "https://x.com/de/3", "https://x.com/it/3", "https://x.net/de/3/", "u://v://w.org/y", "http://q.net?a=/de/", "http://q.net/" + "de/" * 50_000,
]


def test_listed_rules(spark):
    got = url_filter.judge_urls(spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id int, url string, host string")).collect()
    rules = {r.page_id: (r.host, r.rule, r.verdict if r.rule else None) for r in got}
    assert [rules[i][1] for i in range(len(URLS))] == [
        None, None, None, None, "org/", "example.org/es/", "example.org/en/1", "org/", "org/", "com/fr/", "com/de/", None, None, None, None, None,
    ]
    assert rules[3][0] == "example.org" and rules[13][0] == "v:" and rules[14][0] == "q.net"
    assert {r.path for r in got if r.page_id in (0, 1, 2, 3, 14)} == {""}


def test_mined_rules_hold_for_their_examples(spark):
    dice = random.Random(3)
    urls = [f"http://{dice.choice(['blog', 'www'])}.{dice.choice('abc')}.com/{lang}/{n}" for n in range(600) for lang in [dice.choice(["bets", "news", "mixed"])]]
    verdict = lambda u: "block" if "/bets/" in u or ("/mixed/" in u and "//blog" in u) else "allow"
    rules = url_filter.mine_rules(spark.createDataFrame([(u, verdict(u)) for u in urls], "url string, verdict string"), 0.02)
    found = {r.words: r.verdict for r in rules}
    assert found[("/bets",)] == "block" and found[("/news",)] == "allow" and found[("/mixed", "blog.")] == "block"
    words = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_filter.url_words(F.col("url")).alias("words"))
    for row in words.select("url", url_filter.mined_verdict(F.col("words"), rules).alias("m")).collect():
        assert row.m.verdict == verdict(row.url)
        fitting = [r for r in rules if all({"/": f"/{w[1:]}/", "?": "?"}.get(w[0], w) in row.url for w in r.words)]
        assert row.m.confidence == max(r.confidence for r in fitting)


def test_no_addresses(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0

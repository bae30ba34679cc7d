"""Packing, vector search, toxicity, the language model and near duplicates on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from packetlens.llm import language_model, near_duplicates, packing, toxicity, vector_search

WORDS = "the of and to in is that for it was on are as with they at be this from have or by one had not but what all were when".split()


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_packing_restores_every_document(spark):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_str(packing.read_tokenizer())
    texts = [None, "", " a  b\n c ", "é, d's 12.5!", sentence(1, 700), "same", "same"]
    pieces = packing.pack(spark.createDataFrame(enumerate(texts), "doc_id int, text string"), packing.read_tokenizer(), length=64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.cut for p in own] == [True] * (len(own) - 1) + [False]
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n == 64 for s, n in filled.items() if s != max(filled))


@pytest.mark.parametrize("queries_at_once", [vector_search.QUERIES_AT_ONCE, 4])
def test_search_equals_brute_force(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", queries_at_once)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 8)) * rng.choice([1, 20, 300], (300, 1))).astype(int)
    vectors[5:40] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (None, [1] * 8), (401, [1, 2])]
    got = vector_search.top_products(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), F.col("vec_id") % 20 == 0, 3).collect()
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:3]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not [r for r in got if r.query_id == 400]


def test_vectors_with_missing_components_take_no_part(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan"), 0.0],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(vector_search.scaled_integers(F.col("v")).alias("i")).collect()
    assert [r.i for r in got] == [[128, -1], None, None, None]


def test_toxicity_separates_held_out_texts(spark):
    # Abuse made up for the test.
    rude = lambda i: f"{sentence(i, 30)} you are an idiot {sentence(i + 1, 30)} stupid loser"
    docs = spark.createDataFrame([(i, rude(i) if i % 3 == 0 else sentence(i, 70)) for i in range(240)] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(170, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert min(scores[i] for i in range(160, 240) if i % 3 == 0) > 0.5 > max(scores[i] for i in range(160, 240) if i % 3)
    assert scores[900] < 0.3 and scores[901] < 0.3
    assert toxicity.reject_toxic(docs, model).count() == 162
    assert {r.score for r in toxicity.score_documents(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.0}


def test_toxicity_learns_stems_that_copies_do_not_fake(spark):
    # "grumbl..." and "oddword..." are made up for the test; only the first is abuse.
    rude = [(f"{sentence(i, 20)} grumbl{'abcdefgh'[i % 8]} {sentence(i + 500, 20)}", 1.0) for i in range(40)]
    copies = [(f"{sentence(999, 30)} oddwordly", 1.0)] * 40
    clean = [(sentence(i + 100, 40), 0.0) for i in range(300)] + [(None, 0.0), ("", 1.0)]
    assert toxicity.learn_stems(spark.createDataFrame(rude + copies + clean, "text string, label double")) == ("grum",)


def test_language_model_counts_exactly_and_beats_counts_alone(spark):
    texts = ["a b a b a b a b " * 5 + str(i % 3) for i in range(60)] + [None, "", "A b"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    model = language_model.train(docs.where("doc_id < 50"))
    counts = Counter(w for t in texts[:50] for w in [*t.lower().split(), None])
    total = sum(counts.values())
    for r in language_model.score(docs, model).collect():
        words = [*(texts[r.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base)
        assert r.score > r.base_score or len(words) < 5


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(2).normal(size=(language_model.FEATURES * language_model.BUCKETS + 1, language_model.CLASSES)).astype(np.float32)
    _, classes, features = language_model.context_features([b"a bc def", b"", b"x"])
    assert np.allclose(language_model.class_probabilities(weights, features).sum(1), 1, atol=1e-5)
    assert (classes == language_model.END_CLASS).sum() == 3 and len(classes) == 7


def test_near_duplicates_equal_brute_force(spark):
    texts = {i: sentence(i, 60) for i in range(20)}
    for i in range(20, 140):  # copies with one or several words changed
        words = texts[i % 4].split()
        for at in random.Random(i).sample(range(60), i % 4):
            words[at] = f"w{i}"
        texts[i] = " ".join(words).upper()
    texts |= {200: None, 201: " \n", 202: "two words", 203: "Two  words"}
    near = near_duplicates.Similarity(words=3, percent=85)
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = near_duplicates.near_duplicate_groups(docs, near).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in texts}
    assert near_duplicates.drop_near_duplicates(docs, near).count() == len(set(group.values()))

"""Very long texts, odd records and clashing columns do not stop or change the corpus operators."""

from __future__ import annotations

import json
import math
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from packetlens.llm import chat_format, decontamination, near_duplicates, secret_scan

DOCS = "doc_id bigint, text string"


def test_numbers_with_very_many_parts(spark):
    item = "What is the sum of the first seven prime numbers of the second row in the table above?"
    long = ",".join(["17"] * 1_000_000)
    docs = spark.createDataFrame([(1, f"{long} {item}"), (2, long), (3, None)], DOCS)
    held = decontamination.contaminated(docs, spark.createDataFrame([(5, item), (6, None)], "item_id bigint, text string"))
    assert [(r.doc_id, r.item_id) for r in held.collect()] == [(1, 5)]


def plain_entropy(text: str, window: int) -> float | None:
    spread = lambda part: -sum(n / window * math.log2(n / window) for n in Counter(part).values())
    return max((spread(text[i : i + window]) for i in range(len(text) - window + 1)), default=None)


def test_entropy_equals_counting_every_window(spark):
    dice = random.Random(6)
    texts = ["", "a", "ab" * 5, *["".join(dice.choices("abcé1😀", k=dice.randint(3, 60))) for _ in range(60)]]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secret_scan.max_window_entropy(F.col("t"), 8).alias("e"))
    for r in rows.collect():
        expected = plain_entropy(r.t, 8)
        assert (r.e is None) == (expected is None) and (expected is None or math.isclose(r.e, expected, abs_tol=1e-9)), r.t


def test_unbroken_strings_of_a_million_characters(spark):
    dice = random.Random(7)
    random_part = "".join(dice.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=30))  # made up
    texts = ["gh1" * 333_333 + random_part, "gh" * 500_000, "x" * 500_000 + "_example_" + "y" * 500_000, "=" * 1_000_000]
    began = time.time()
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: [s.kind for s in r.secrets] for r in found} == {0: ["entropy"], 1: [], 2: [], 3: []}
    assert time.time() - began < 120


def test_example_parts_are_left_out(spark):
    key = "zX9qLm2Rt7Wb4Kc8Vn3P"  # made up
    texts = [f"{key}_example", f"example_example_{key}", f"my{key}example", f"docs/example/{key}", "example_EXAMPLE-changeme=placeholder"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert [len(r.secrets) for r in sorted(found, key=lambda r: r.doc_id)] == [1, 1, 0, 1, 0]


def test_chats_with_long_texts_and_more_fields(spark):
    # Chats made up for the test.
    records = [
        {"id": 7, "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": 'b "quoted": \\ \n', "name": "x"}], "tags": ["messages", {"role": 1}]},
        {"prompt": '{"messages": "no"}', "response": None, "score": [1, 2.5, "p"]},
        {"messages": []}, {"prompt": "a"}, {"prompt": "a", "response": "b", "messages": [{"role": "user", "content": "a"}]},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(10, '{"prompt": "\\q", "response": "b"}'), (11, None), (12, '{"prompt": "a", "response": "b"')]
    turns = {r.id: r.t for r in spark.createDataFrame(rows, "id int, r string").select("id", chat_format.canonical_turns(F.col("r")).alias("t")).collect()}
    assert [tuple(t) for t in turns[0]] == [("user", "a"), ("assistant", 'b "quoted": \\ \n')]
    assert [tuple(t) for t in turns[1]] == [("user", '{"messages": "no"}'), ("assistant", "")]
    assert all(turns[i] is None for i in (2, 3, 4, 10, 11, 12))

    long = spark.range(1).select(F.to_json(F.struct(F.lit("a").alias("prompt"), F.repeat(F.lit('b"<|'), 6_000_000).alias("response"))).alias("record"))
    digest = chat_format.chat_digests(chat_format.format_chats(long.withColumn("conv_id", F.lit(1)))).first()
    assert digest.n_turns == 2 and digest.loss_chars == 24_000_000


def test_filters_keep_clashing_columns(spark):
    rows = [(1, "one two three four five six seven", 3, "x"), (2, "one two three four five six seven", 4, "y"), (None, None, 5, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, held string")
    docs = docs.withColumnsRenamed({"held": "__held"}).withColumn("a.b", F.lit(1)).withColumn("__dropped", F.lit(2))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.n_chars for r in kept.collect()) == [3, 5]
    items = spark.createDataFrame([(1, "one two three four five six seven")], "item_id bigint, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and [r.n_chars for r in kept.collect()] == [5]
    masked = secret_scan.redact_documents(docs)
    assert masked.columns == docs.columns and masked.count() == 3
    for empty in (near_duplicates.drop_near_duplicates(docs.limit(0)), decontamination.drop_contaminated(docs.limit(0), items), secret_scan.redact_documents(docs.limit(0))):
        assert empty.count() == 0

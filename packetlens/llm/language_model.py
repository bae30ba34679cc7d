"""Score texts with a hashed maximum-entropy language model.

The probability of a word is that of its class in the given context, times
that of the word within its class (a class-factored softmax):

* a word's class follows from its last two bytes;
* the class is predicted from hashed features of the context: the word before,
  the two words before, and, skipping one, the word before that one;
* within a class, words are as likely as their smoothed counts.

Counts cover all training texts.  Feature weights are fitted by updates that
every partition contributes to: the difference between how often a feature met
a class and how often the model expected it to, scaled by these counts.

Words are counted and scored in Python workers, on numpy arrays.  Tables sent
to workers have a fixed size: the weights, and the words that make up at least
one in ``FREQUENT`` tokens, of which there can be no more than that.  Rarer
words meet their counts in a shuffle join, where none of them can be hot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlens.session import cut_lineage
from packetlens.sources.tables import read_table

SMOOTHING = 0.1
FREQUENT = 1 << 17
CLASSES = 32  # the last one is the end of a text
END_CLASS = CLASSES - 1
BUCKETS = 1 << 14  # for each of the features
FEATURES = 3
UPDATES = 1  # after the first, which needs counts only
PRIOR = 30  # tokens' worth of the overall class shares that each feature starts from

CHUNK_BYTES = 2 << 20
COUNTED_WORDS = 500_000  # distinct words that a worker gathers before it passes them on
CLASS_COLUMNS = [f"c{i}" for i in range(CLASSES)]

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_ODD = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64)] * 2


def _powers(n: int) -> list[np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2**64, up to ``n``."""
    if len(_POWERS[0]) < n:
        _POWERS[:] = [np.cumprod(np.append(np.uint64(1), np.full(n, x % 2**64, np.uint64))) for x in (_ODD, pow(_ODD, -1, 2**64))]
    return _POWERS


def context_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens of lower-case ``texts``: text number, class, and feature rows (tokens x FEATURES).

    Each text ends with a token of its own, which is the context of the next
    text's first words too: contexts never reach across it.
    """
    raw = np.frombuffer(b"".join(t + b" . " for t in texts), np.uint8)  # "." holds the end token's place
    text_ends = np.cumsum([len(t) + 3 for t in texts])
    space = _SPACE[raw]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(text_ends, start, side="right")
    is_end = start == text_ends[text] - 2

    power, inverse = _powers(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: len(raw)])])
    word = (sums[end] - sums[start]) * inverse[start]
    word = np.where(is_end, np.uint64(0), word ^ (word >> np.uint64(31)))
    last_two = raw[end - 1].astype(np.int64) * 257 + np.where(end - start > 1, raw[end - 2], 0)
    classes = np.where(is_end, END_CLASS, (last_two * 40503 >> 7) % END_CLASS)

    before = np.concatenate([np.zeros(2, np.uint64), word])
    one, two = before[1:-1], np.where(before[1:-1] == 0, np.uint64(0), before[:-2])
    odd = np.uint64(_ODD)
    hashed = np.stack([one * odd, (one * odd + two) * odd, (two + np.uint64(7)) * odd], 1) >> np.uint64(64 - 14)
    return text, classes, hashed.astype(np.int64) + np.arange(FEATURES) * BUCKETS


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[bytes]]]:
    """Lower-case texts of a batch, a few megabytes at a time."""
    texts, size, first = [], 0, 0
    for i, text in enumerate(batch["text"]):
        texts.append((text.as_py() or "").encode("utf8", "surrogatepass").lower())
        size += len(texts[-1])
        if size >= CHUNK_BYTES or i == len(batch) - 1:
            yield slice(first, i + 1), texts
            texts, size, first = [], 0, i + 1


def _count_words(texts: DataFrame) -> DataFrame:
    """``word, count`` of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "count"])
        for batch in batches:
            for _, chunk in _chunks(batch):
                for text in chunk:
                    counts.update(text.split())
                if len(counts) >= COUNTED_WORDS:
                    yield as_batch()
                    counts = Counter()
        yield as_batch()

    return texts.mapInArrow(count, "word binary, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def class_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Softmax over classes for each token; the last row of ``weights`` is the bias."""
    scores = weights[features[:, 0]]
    for i in range(1, FEATURES):
        scores += weights[features[:, i]]
    scores += weights[-1]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def _feature_sums(texts: DataFrame, weights: np.ndarray | None) -> np.ndarray:
    """How often each feature met each class, or, given weights, was expected to.

    Partitions send one row per feature that they saw; the sum is a table of
    fixed size.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES * BUCKETS * CLASSES)
        for batch in batches:
            for _, chunk in _chunks(batch):
                _, classes, features = context_features(chunk)
                if weights is None:
                    for f in features.T:
                        total += np.bincount(f * CLASSES + classes, minlength=len(total))
                    continue
                chances = class_probabilities(weights, features)
                for f in features.T:
                    order = np.argsort(f, kind="stable")
                    seen, at = np.unique(f[order], return_index=True)
                    total.reshape(-1, CLASSES)[seen] += np.add.reduceat(chances[order], at, axis=0)
        rows = total.reshape(-1, CLASSES)
        seen = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *[pa.array(c) for c in rows[seen].T]], names=["feature", *CLASS_COLUMNS])

    schema = "feature bigint, " + ", ".join(f"{c} double" for c in CLASS_COLUMNS)
    summed = texts.mapInArrow(gather, schema).groupBy("feature").agg(*[F.sum(c).alias(c) for c in CLASS_COLUMNS]).toPandas()
    table = np.zeros((FEATURES * BUCKETS, CLASSES))
    table[summed["feature"]] = summed[CLASS_COLUMNS]
    return table


@dataclass(frozen=True)
class LanguageModel:
    """Word counts (a table) and everything else that scoring needs (of fixed size)."""

    counts: DataFrame
    frequent: dict[bytes, float]  # log10 of the smoothed count
    tokens: int
    distinct: int
    ends: int
    weights: np.ndarray
    class_mass: np.ndarray


def _class_masses(counts: DataFrame) -> np.ndarray:
    """Smoothed count of each class, with one unknown word in each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES)
        for batch in batches:
            _, classes, _ = context_features([b" ".join(batch["word"].to_pylist())])
            total += np.bincount(classes[:-1], batch["count"].to_numpy(zero_copy_only=False) + SMOOTHING, CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total)], names=["class", "mass"])

    rows = counts.mapInArrow(gather, "class bigint, mass double").groupBy("class").agg(F.sum("mass").alias("mass")).collect()
    mass = np.full(CLASSES, SMOOTHING)
    for r in rows:
        mass[r["class"]] += r.mass
    return mass


def train(texts: DataFrame, updates: int = UPDATES) -> LanguageModel:
    """Learn from all ``texts`` (column ``text``).  Without any, every word is equally unknown."""
    texts = texts.select("text")
    counts = cut_lineage(_count_words(texts))
    ends = texts.count()
    words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    tokens = words + ends
    common = counts.where(F.col("count") * FREQUENT >= tokens).toPandas()  # at most FREQUENT rows
    frequent = dict(zip(map(bytes, common["word"]), np.log10(common["count"].to_numpy(float) + SMOOTHING).tolist()))

    met = _feature_sums(texts, None)
    share = met[:BUCKETS].sum(0) + 1.0
    share /= share.sum()
    expected = met.sum(1, keepdims=True) * share
    weights = np.zeros((FEATURES * BUCKETS + 1, CLASSES), np.float32)
    weights[-1] = np.log(share)
    # Log ratios are steps along the gradient, scaled by how often a feature occurs;
    # as every token has FEATURES features, each takes its part of a step.
    step = lambda e: (np.log((met + share * PRIOR) / (e + share * PRIOR)) / FEATURES).astype(np.float32)
    weights[:-1] += 2 * step(expected)
    for _ in range(updates):
        weights[:-1] += 2 * step(_feature_sums(texts, weights))
    mass = _class_masses(counts)
    mass[END_CLASS] = ends + SMOOTHING
    return LanguageModel(counts, frequent, tokens, distinct + (ends > 0), ends, weights, mass)


def score(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``texts``.

    ``score`` is the log10 probability of the text under the model, and
    ``base_score`` under the word counts alone.  Null and empty texts consist
    of their end.  Repeated rows are scored each; other columns than ``doc_id``
    and ``text`` are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast((model.frequent, model.weights, np.log10(model.class_mass)))
    end_log, end_known = float(np.log10(model.ends + SMOOTHING)), int(model.ends > 0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, weights, mass = shared.value
        for batch in batches:
            for rows, chunk in _chunks(batch):
                text, classes, features = context_features(chunk)
                chance = class_probabilities(weights, features)[np.arange(len(classes)), classes]
                context = np.bincount(text, np.log10(np.maximum(chance, 1e-30)) - mass[classes], len(chunk))
                tokens, known, logs, rare = [], [], [], []
                for t in chunk:
                    words = t.split()
                    found = np.fromiter(map(frequent.get, words, repeat(np.nan)), float, len(words))
                    missing = np.isnan(found)
                    tokens.append(len(words) + 1)
                    known.append(len(words) - int(missing.sum()) + end_known)
                    logs.append(float(found[~missing].sum()) + end_log)
                    rare.append([words[i] for i in np.flatnonzero(missing)])
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(logs), pa.array(context), pa.array(rare, pa.list_(pa.binary()))],
                    names=["row", "doc_id", "n_tokens", "known", "logs", "context", "rare"],
                )

    doc_id = texts.select("doc_id").schema[0].dataType.simpleString()
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    measured = cut_lineage(numbered.mapInArrow(measure, f"row bigint, doc_id {doc_id}, n_tokens bigint, known bigint, logs double, context double, rare array<binary>"))
    looked_up = measured.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left")
    rare = looked_up.groupBy("row").agg(F.count("count").alias("rare_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_logs"))
    whole = measured.drop("rare").join(rare, "row", "left")
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    every = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    return whole.select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * every).alias("base_score"), (logs + F.col("context")).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Every tenth document, by a checksum of its id, is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train(documents.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    scored = score(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

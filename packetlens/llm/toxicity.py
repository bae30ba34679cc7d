"""Score texts for toxicity with gradient-boosted trees over a few dense features.

A text is described by how often it uses words of abuse, plainly or disguised
(``1d10t``), how often they stand close to "you", and how much it shouts: words
in capitals, exclamation and question marks.  English words of abuse are listed;
word stems of abuse in other languages are learned from the labelled texts, as
those that toxic texts hold far more often.  Boosted trees turn the features into a margin, and isotonic regression turns the margin into the share of toxic
texts among labelled ones with such a margin.

Features are built-in expressions; the model is fitted on a bounded sample of
labelled texts and applied to every text where it is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlens.session import cut_lineage
from packetlens.sources.tables import read_table

# Common English words of abuse.
ABUSE = (
    "airhead", "braindead", "brainless", "bimbo", "buffoon", "clown", "cockroach", "coward", "creep", "cretin", "crybaby", "degenerate",
    "dimwit", "dirtbag", "disgrace", "disgusting", "douche", "dumb", "dumbass", "dummy", "dunce", "failure", "fatso", "filth", "filthy",
    "fool", "freak", "garbage", "halfwit", "hideous", "idiot", "idiotic", "idiots", "imbecile", "jackass", "jerk", "knucklehead",
    "laughable", "leech", "liar", "loser", "losers", "lowlife", "lunatic", "maggot", "moron", "moronic", "morons", "nitwit", "parasite",
    "pathetic", "pig", "psycho", "puke", "rat", "repulsive", "retard", "scum", "scumbag", "shameful", "simpleton", "skank", "sleazy",
    "slob", "snake", "stupid", "stupidity", "sucker", "swine", "trash", "twat", "twit", "ugly", "useless", "vermin", "vile", "weirdo",
    "wimp", "worthless", "wretch",
)
DISGUISES = ("013457@$", "oieastas")  # characters, and the letters that they stand for

NEAR_YOU = rf"\b(?:you|your|you're|yourself|ur)\b(?:\W+\w+){{0,3}}?\W+(?:{'|'.join(ABUSE)})\b|\b(?:{'|'.join(ABUSE)})\b(?:\W+\w+){{0,3}}?\W+you\b"

FEATURES = ("abuse", "abuse_density", "disguised", "near_you", "capitals", "marks", "stems", "stem_density")

SAMPLE_ROWS = 20_000  # labelled texts that the model is fitted on, about
CALIBRATION = 4  # every fourth of them is kept for the calibration
REJECT_AT = 0.3

STEM_LENGTHS = range(4, 9)  # letters
STEM_TEXTS = 5_000  # labelled texts that stems are learned from, about
STEM_MIN_TOXIC = 5  # toxic texts that hold a stem
STEM_MIN_RATIO = 20  # times that toxic texts hold it more often than others
MAX_STEMS = 2_000


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}0-9@$]+")


def learn_stems(labelled: DataFrame, texts: int = STEM_TEXTS) -> tuple[str, ...]:
    """Beginnings of words that mark toxic texts, from rows of ``text`` and ``label`` (0 or 1).

    At most ``MAX_STEMS``, those in most toxic texts first.  Copies of a text
    would make all of its words look telling, so of texts that share the least
    hash of their three-word runs one is taken.
    """
    share = min(1.0, texts / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    split = sample.select("label", _words(F.col("text")).alias("words")).where(F.size("words") > 2)
    run = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)])
    once = split.withColumn("run", F.array_min(F.transform(F.sequence(F.lit(0), F.size("words") - 3), run))).dropDuplicates(["label", "run"])
    once = cut_lineage(once.select("label", F.array_distinct("words").alias("words")))
    total = {r.label: r["count"] for r in once.groupBy("label").count().collect()}

    beginnings = lambda n: F.transform(F.filter("words", lambda w: F.length(w) >= n), lambda w: F.substring(w, 1, n))
    stems = F.array_distinct(F.concat(*map(beginnings, STEM_LENGTHS)))
    held = once.select("label", F.explode(stems).alias("stem")).groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    ratio = F.col("toxic") / max(1, total.get(1.0, 0)) / ((F.col("other") + 0.5) / max(1, total.get(0.0, 0)))
    telling = held.where((F.col("toxic") >= STEM_MIN_TOXIC) & (ratio >= STEM_MIN_RATIO)).orderBy(F.desc("toxic"), F.length("stem"), "stem")
    found = {r.stem for r in telling.limit(MAX_STEMS).collect()}
    # A stem says nothing new where a shorter one is known.
    return tuple(sorted(s for s in found if not any(s[:n] in found for n in range(STEM_LENGTHS[0], len(s)))))


def describe(rows: DataFrame, stems: tuple[str, ...] = ()) -> DataFrame:
    """Replace the ``text`` of ``rows`` by its features.

    They are 0 for null and empty texts.  Densities are per 1,000 characters.
    """
    kept = [c for c in rows.columns if c != "text"]
    # Words are split once, into a column that several features read.
    split = rows.select(*kept, "text", _words(F.col("text")).alias("__words"))
    plain = F.size(F.filter("__words", lambda w: w.isin(*ABUSE)))
    disguised = F.size(F.filter("__words", lambda w: w.rlike(r"[0-9@$]") & ~w.isin(*ABUSE) & F.translate(w, *DISGUISES).isin(*ABUSE)))
    by_length = {n: [s for s in stems if len(s) == n] for n in sorted({len(s) for s in stems})}
    begins = lambda w: reduce(or_, [F.substring(w, 1, n).isin(*known) for n, known in by_length.items()])
    stemmed = F.size(F.filter("__words", begins)) if stems else F.lit(0)
    per_1000 = 1000.0 / F.greatest(F.length("text"), F.lit(200))
    counted = split.select(*kept, "text", plain.alias("__abuse"), disguised.alias("__disguised"), stemmed.alias("__stems"), per_1000.alias("__per_1000"))
    values = (
        F.col("__abuse"),
        F.col("__abuse") * F.col("__per_1000"),
        F.col("__disguised"),
        F.when(F.col("__abuse") > 0, F.regexp_count(F.lower("text"), F.lit(NEAR_YOU))),
        F.regexp_count("text", F.lit(r"\b[A-Z]{3,}\b")) * F.col("__per_1000"),
        F.regexp_count("text", F.lit(r"[!?]")) * F.col("__per_1000"),
        F.col("__stems"),
        F.col("__stems") * F.col("__per_1000"),
    )
    # size() of null is -1 in some sessions.
    return counted.select(*kept, *[F.greatest(F.coalesce(v.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(name) for name, v in zip(FEATURES, values)])


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted trees, calibration and stems, or a constant ``share`` where labels tell nothing."""

    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float
    stems: tuple[str, ...] = ()

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace the ``text`` of ``rows`` by ``score``, 0 to 1."""
        kept = [c for c in rows.columns if c != "text"]
        if self.trees is None:
            return rows.select(*kept, F.lit(self.share).alias("score"))
        scored = self.calibration.transform(_margins(self.trees, describe(rows, self.stems)))
        return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("__score"))).alias("score"))


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="__features").transform(rows)


def _margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(_vectors(rows)).withColumn("__margin", vector_to_array("rawPrediction")[1])


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on the texts of ``labels`` (``doc_id, toxic``), or on about ``sample_rows`` of them.

    The sample goes by a hash of the id, so it is the same in every run.  Rows
    without id or label are left out.  Where the labels are all alike, or there
    are none, every text gets their mean (0 without labels).
    """
    known = labels.select("doc_id", F.col("toxic").cast("double").alias("label")).where("doc_id is not null and label is not null")
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_rows
    texts = cut_lineage(texts.select("doc_id", "label", "text"))
    counts = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(None, None, next(iter(counts), 0.0))

    kept_back = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION)) == 0
    stems = learn_stems(texts.where(~kept_back))
    rows = cut_lineage(describe(texts, stems))
    trees = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__class", maxDepth=3, maxIter=12, stepSize=0.3, seed=1)
    model = trees.fit(_vectors(rows.where(~kept_back)))
    held = rows.where(kept_back)
    held = held if held.take(1) else rows  # a handful of labels: calibrate on all
    calibration = IsotonicRegression(featuresCol="__margin", labelCol="label", predictionCol="__score").fit(_margins(model, held).select("__margin", "label"))
    return ToxicityModel(model, calibration, 0.0, stems)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``documents`` (``doc_id, text``), repeated ones included."""
    return model.score(documents.select("doc_id", "text"))


def reject_toxic(documents: DataFrame, model: ToxicityModel, reject_at: float = REJECT_AT) -> DataFrame:
    """``documents`` without the rows that score ``reject_at`` or more; columns stay as they are."""
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("__row")
    scored = model.score(documents.select(whole, "text"))
    return scored.where(F.col("score") < reject_at).select("__row.*")


def held_out(doc_id: Column) -> Column:
    """Every fourth document, by a checksum of its id, is kept from fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_documents(documents, fit(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))

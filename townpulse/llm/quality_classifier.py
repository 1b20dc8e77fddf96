"""A text-quality classifier trained without hand-made labels.

Simple labellers each look at one trait of a text and vote good, bad or not at
all. Expectation-maximisation over the counted vote patterns estimates how often
each labeller is right, and with that how probably a document is good. These
probabilities train a linear scorer on hashed word shapes, which then
scores every document, those included on which no labeller voted.

The scorer is fitted on a sample of at most TRAINING_ROWS documents, drawn by
hash; everything else covers all documents. Null and empty texts have no
features and score 0. Repeated rows get equal scores. Extra columns don't matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townpulse.llm.common import documents, stored, words

TRAINING_ROWS = 20_000
FEATURES = 1 << 16
MIN_SCORE = 0.5


def traits(docs: DataFrame) -> DataFrame:
    """Per document the numbers that the labellers look at."""
    d = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("w", words("text"))
    length = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    d = d.select(
        "doc_id",
        "w",
        F.size("w").alias("n"),
        F.size(F.array_distinct("w")).alias("distinct"),
        F.size(F.filter("w", lambda x, i: x == F.get("w", i - 1))).alias("stuttered"),
        F.size(F.filter("w", lambda x: F.length(x) <= 3)).alias("short"),
        length("[#*$%&|<>{}=~^]").alias("symbols"),
        length("!").alias("shouts"),
        length("\\p{Lu}").alias("capitals"),
        F.length("text").alias("chars"),
    )
    share = lambda c, of="n": F.when(F.col(of) > 0, F.col(c) / F.col(of))
    return d.select(
        "doc_id",
        "n",
        share("symbols").alias("symbols"),
        share("shouts").alias("shouts"),
        share("capitals", "chars").alias("capitals"),
        share("stuttered").alias("stuttered"),
        F.when(F.col("n") >= 20, share("short")).alias("short"),
        F.when(F.col("n").between(20, 2000), share("distinct")).alias("distinct"),
    )


def vote(trait: str, good: float, bad: float) -> Column:
    """1 at ``good`` or beyond, 0 at ``bad`` or beyond, null between them."""
    x = F.col(trait)
    better, worse = (x <= good, x >= bad) if good < bad else (x >= good, x <= bad)
    return F.when(better, 1).when(worse, 0).alias(trait)


LABELLERS = {
    "symbols": (0.02, 0.1),
    "shouts": (0.05, 0.2),
    "capitals": (0.1, 0.3),
    "stuttered": (0.02, 0.1),
    "short": (0.15, 0.05),
    "distinct": (0.5, 0.3),
}


def labeller_accuracy(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """(posteriors, rates) by expectation-maximisation over vote patterns.

    ``votes`` has a row per pattern (1, 0, nan); posteriors are the patterns'
    probabilities of being good; rates[c, j] is how often labeller j votes 1 on
    documents of class c. Starts from the mean vote.
    """
    given, ones = ~np.isnan(votes), np.nan_to_num(votes)
    good = (ones.sum(1) + 0.5) / (given.sum(1) + 1)
    for _ in range(steps):
        weight = np.stack([1 - good, good]) * counts
        rates = (weight @ ones + 1) / (weight @ given + 2)
        prior = weight.sum(1) / weight.sum()
        score = np.log(prior)[:, None] + np.log(rates) @ ones.T + np.log(1 - rates) @ (given & (ones == 0)).T
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            return new, rates
        good = new
    return good, rates


def weak_labels(docs: DataFrame) -> DataFrame:
    """(doc_id, good): the probability that a document is good, from the labellers' votes."""
    names = list(LABELLERS)
    voted = stored(traits(docs).filter("n > 0").select("doc_id", *[vote(t, *limits) for t, limits in LABELLERS.items()]), "votes")
    patterns = voted.groupBy(*names).count().collect()  # three to the number of labellers at most
    votes = np.array([[np.nan if v is None else v for v in r[:-1]] for r in patterns], dtype=float).reshape(-1, len(names))
    good, _ = labeller_accuracy(votes, np.array([r[-1] for r in patterns], dtype=float)) if patterns else ([], None)
    rows = [(*r[:-1], float(p)) for r, p in zip(patterns, good)]
    table = docs.sparkSession.createDataFrame(rows, ", ".join(f"{n}_ int" for n in names) + ", good double")
    same = [voted[n].eqNullSafe(table[f"{n}_"]) for n in names]
    return voted.join(F.broadcast(table), same).select("doc_id", "good")


def tokens(docs: DataFrame, *more: str) -> DataFrame:
    """``tokens``: the shape of each word (letters and digits levelled, runs shortened), and = where a word repeats the last one."""
    text = F.coalesce("text", F.lit(""))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "\\p{Lu}+", "A"), "\\p{Ll}+", "a"), "[0-9]+", "0")
    d = docs.select("doc_id", *more, words(text).alias("w"), words(shape).alias("shapes"))
    again = F.transform(F.filter("w", lambda x, i: x == F.get("w", i - 1)), lambda x: F.lit("="))
    return d.select("doc_id", *more, F.concat("shapes", again).alias("tokens"))


def fit_scorer(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel:
    """A logistic scorer of hashed word shapes; each document counts for both classes by its probability."""
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = tokens(docs.join(F.broadcast(chosen), "doc_id"), "good")
    both = sample.select("tokens", F.inline(F.array(*[F.struct(F.lit(y).alias("label"), w.alias("weight")) for y, w in ((1.0, F.col("good")), (0.0, 1 - F.col("good")))])))
    hashed = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=FEATURES)
    level = Normalizer(inputCol="counts", outputCol="features", p=2.0)
    linear = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50)
    return Pipeline(stages=[hashed, level, linear]).fit(stored(both.filter("weight > 0.001"), "training_rows"))


def quality_scores(docs: DataFrame) -> DataFrame:
    """doc_id, score (probability of good text), kept."""
    labels = stored(weak_labels(docs), "weak_labels")
    if labels.isEmpty():
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    scored = fit_scorer(docs, labels).transform(tokens(docs))
    score = F.when(F.size("tokens") > 0, vector_to_array("probability")[1]).otherwise(0.0)
    return scored.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= MIN_SCORE)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the votes of simple labellers."""
    return quality_scores(documents(spark, tables_dir))

"""Quality score of a text by a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts. Each path from a root
to any node becomes a rule, a conjunction of comparisons. A lasso logistic
regression weighs the rules and drops most of them, and what is left is
compiled into one column expression, so scoring is a plain projection.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.llm.common import let, load

THRESHOLD = 0.3

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, at most?, value) for each comparison


def _statistics(text: Column) -> list[Column]:
    """Ratios that do not depend on the language; all are 0 for an empty text."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def per(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    def distinct_share(items: Column) -> Column:
        return let(items, lambda a: per(F.size(F.array_distinct(a)), F.size(a)))

    chars = F.length(text)
    gaps = count(r"[\x20\x09-\x0D]+") + 1
    symbols = chars - F.length(F.translate(text, "#*$%&|<>{}[]\\^~=_@+", ""))
    return [
        F.log1p(chars), per(chars, gaps), per(symbols, chars), per(count(r"\p{Lu}"), chars), per(count(r"[0-9]"), chars),
        per(chars - F.length(F.translate(text, "!?", "")), gaps), per(chars - F.length(F.translate(text, ".,;:", "")), gaps),
        distinct_share(F.split(text, r"[\x20\x09-\x0D]+")), distinct_share(F.split(text, "\n")),
    ]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """Chance that the text is good, between 0 and 1."""
        def logistic(stats: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.weights.items():
                total = total + F.when(_holds(rule, stats), F.lit(weight)).otherwise(F.lit(0.0))
            return 1 / (1 + F.exp(-total))

        return let(F.array(*_statistics(text)), logistic)


def _holds(rule: Rule, stats: Column) -> Column:
    out = F.lit(True)
    for i, at_most, value in rule:
        out = out & ((stats[i] <= value) if at_most else (stats[i] > value))
    return out


def tree_rules(description: str) -> set[Rule]:
    """Every path of the trees in MLlib's printed description, as a rule."""
    rules, path = set(), []
    for line in description.splitlines():
        if "Tree" in line:
            path = []
        m = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line)
        if m:
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (int(m[3]), m[4] == "<=", float(m[5])))]
            rules.add(tuple(sorted({c for _, c in path})))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Learn the ensemble from labelled documents.

    At most ``max_rows`` labelled documents are used, chosen by a hash of
    their id, so the sample is small enough to broadcast and the texts never
    move. Documents with contradicting labels count as bad. With labels of
    one class only, or none, every text gets that class's share (0.5 for
    none) as its score.
    """
    sample = (
        labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    train = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("label", F.array(*_statistics(F.col("text"))).alias("stats"))
        .select("label", "stats", array_to_vector("stats").alias("features")).persist())
    try:
        n, good = train.agg(F.count("*"), F.sum("label")).first()
        if not n or good in (0, n):
            share = (good + 0.5) / (n + 1) if n else 0.5
            return RuleEnsemble(math.log(share / (1 - share)), {})
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=5, seed=seed,
                                        featureSubsetStrategy="0.5", labelCol="label").fit(train)
        rules = sorted(tree_rules(forest.toDebugString))
        held = F.array(*[_holds(r, F.col("stats")).cast("double") for r in rules] or [F.lit(0.0)])
        fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, labelCol="label", standardization=False).fit(
            train.select("label", array_to_vector(held).alias("features")))
    finally:
        train.unpersist()
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients) if abs(w) > 1e-6}
    return RuleEnsemble(float(fitted.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """One document in five is never learnt from, so it can measure the score."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_on_open_labels(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    return fit_rules(docs, labels.filter(~held_out(F.col("doc_id"))))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(fit_on_open_labels(docs, labels).score(F.col("text")) >= threshold)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; null texts count as empty and repeated rows are scored one by one."""
    docs = load(spark, base_dir, "documents")
    model = fit_on_open_labels(docs, load(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

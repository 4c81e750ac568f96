"""Quality rules whose cutoffs come with a guarantee on the good documents they reject.

Fixed base rules reject texts that are too short or mostly repeated. On top
of them every rule in ``RULES`` compares one ratio with a cutoff chosen per
language from labelled documents. A cutoff is taken only when an exact
binomial bound shows that it rejects at most ``max_loss`` of the good
documents of that language, so languages with few labels keep the base rules
alone. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.llm.common import WORD, let, load, stored

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Each rule rejects a text whose ratio lies above the cutoff. Cutoffs are listed from
# lenient to strict; the order is fixed beforehand, which is what makes the test valid.
RULES: dict[str, list[float]] = {
    "symbols_per_char": [0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03],
    "repeated_words": [0.3, 0.25, 0.2, 0.15, 0.1, 0.05],
    "repeated_lines": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2],
    "capitals_per_char": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2],
    "chars_per_word": [60.0, 40.0, 30.0, 20.0, 15.0, 12.0],
    "same_word_share": [0.9, 0.7, 0.5, 0.4, 0.3],
}


def _repeated_window_words(words: Column) -> Column:
    """Words inside a window of WINDOW words that occurs at least twice in the text.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    pay for the sort that finds where the repeats lie.
    """
    def covered(windows: Column) -> Column:
        spots = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
            return F.array_sort(F.transform(same, lambda x: x["i"]))

        def width(p: Column) -> Column:
            # each window adds the words up to the next repeated window, at most its own length
            gaps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)

        # `get` returns null outside the array, and null comparisons are not repeats
        return let(spots, lambda s: let(starts(s), width))

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        repeated = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))
        return F.when(F.size(hashes) > WINDOW, repeated).otherwise(F.lit(0).cast("long"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_statistics(text: Column) -> Column:
    """Counts of one text as a struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(WORD))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda s: (F.size(s) - F.size(F.array_distinct(s))).cast("long")).alias("n_dup_lines"),
            _repeated_window_words(w).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_doubled_words"),
        )

    return let(words, counts)


def base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def _ratios(s: Column) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(s[part].cast("double"), s[whole]), F.lit(0.0))

    return {
        "symbols_per_char": share("n_symbols", "word_chars"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "capitals_per_char": share("n_capitals", "word_chars"),
        "chars_per_word": share("word_chars", "n_words"),
        "same_word_share": share("n_doubled_words", "n_words"),
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed in log space with scaled terms."""
    step = math.log(p / (1 - p))
    start = F.struct((n * math.log1p(-p)).alias("log_term"), (n * math.log1p(-p)).alias("log_sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["log_term"] + F.log((n - i + 1) / i) + F.lit(step)
        top = F.greatest(a["log_sum"], term)
        return F.struct(term.alias("log_term"), (top + F.log(F.exp(a["log_sum"] - top) + F.exp(term - top))).alias("log_sum"))

    terms = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(terms, start, add, lambda a: a["log_sum"]))


def certified_cutoffs(good: DataFrame, max_loss: float = 0.05, error: float = 0.05) -> DataFrame:
    """Strictest cutoff per (stratum, rule) proven to reject few good documents.

    ``good`` has a stratum and statistics ``s`` of documents labelled good. A
    rule may lose ``max_loss / rules`` of them. Its cutoffs are tested from
    lenient to strict, and testing ends at the first that fails, which needs
    no correction within a rule; across rules and strata the error level is
    divided by their number. All rules together then reject at most
    ``max_loss`` of a stratum's good documents, with probability
    ``1 - error`` for all strata at once.
    """
    ratios = _ratios(F.col("s"))
    cutoffs = [(rule, i, c) for rule, grid in RULES.items() for i, c in enumerate(grid)]
    counted = good.groupBy("stratum").agg(
        F.count("*").alias("n"), *[F.count_if(ratios[rule] > c).alias(f"{rule}_{i}") for rule, i, c in cutoffs])
    tests = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(c).alias("cutoff"), F.col(f"{rule}_{i}").alias("lost"))
        for rule, i, c in cutoffs])).alias("t")
    loss = max_loss / len(RULES)
    strata = F.lit(counted.count() or 1)
    # beyond the expected number of losses the tail cannot be small, so it is not summed there
    passed = (F.col("t.lost") < loss * F.col("n")) & (
        binomial_tail(F.when(F.col("t.lost") < loss * F.col("n"), F.col("t.lost")).otherwise(F.lit(0).cast("long")), F.col("n"), loss)
        <= F.lit(error) / (len(RULES) * strata))
    return (
        counted.select("stratum", "n", tests).withColumn("passed", passed)
        .groupBy("stratum", F.col("t.rule").alias("rule"))
        .agg(F.min(F.when(~F.col("passed"), F.col("t.step"))).alias("failed_at"),
             F.collect_list(F.struct("t.step", "t.cutoff")).alias("grid"))
        .select("stratum", "rule", F.array_max(F.transform(
            F.filter("grid", lambda g: F.col("failed_at").isNull() | (g["step"] < F.col("failed_at"))),
            lambda g: F.struct(g["step"], g["cutoff"])))["cutoff"].alias("cutoff"))
        .filter(F.col("cutoff").isNotNull())
    )


def _stratum(lang: Column) -> Column:
    return F.coalesce(lang, F.lit("(none)"))


def _with_verdict(rated: DataFrame, labels: DataFrame, max_loss: float, error: float) -> tuple[Column, Column]:
    """Columns (base_failed, kept) over ``rated``, which holds doc_id, lang and statistics ``s``."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    known = rated.select("doc_id", _stratum(F.col("lang")).alias("stratum"), "s").join(good, "doc_id", "left_semi")
    # a stratum needs hundreds of labels to pass any test, so these rows are few
    chosen = certified_cutoffs(known.filter(~base_failed(F.col("s"))), max_loss, error).collect()
    failed = base_failed(F.col("s"))
    ratios = _ratios(F.col("s"))
    rejected = F.lit(False)
    for rule, ratio in ratios.items():
        cut = [x for r in chosen if r["rule"] == rule for x in (F.lit(r["stratum"]), F.lit(r["cutoff"]))]
        if cut:
            rejected = rejected | F.coalesce(ratio > F.create_map(*cut)[_stratum(F.col("lang"))], F.lit(False))
    return failed, ~failed & ~rejected


def rule_verdicts(docs: DataFrame, labels: DataFrame, max_loss: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per document with its counts and whether the rules keep it.

    Null and empty texts have no words and fail the base rules. Repeated rows
    are rated one by one; a null language is a stratum of its own. Without
    labels only the base rules apply.
    """
    rated = stored(docs.select("doc_id", "lang", text_statistics(F.col("text")).alias("s")), "text-statistics")
    failed, kept = _with_verdict(rated, labels, max_loss, error)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rated.select("doc_id", *[F.col("s")[c].alias(c) for c in counts], failed.alias("base_failed"), kept.alias("kept"), "lang")


def keep_by_rules(docs: DataFrame, labels: DataFrame, max_loss: float = 0.05, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    both = stored(docs.select(F.struct(*docs.columns).alias("doc"), text_statistics(F.col("text")).alias("s")), "rated-documents")
    rated = both.select("doc.doc_id", "doc.lang", "s", "doc")
    _, kept = _with_verdict(rated, labels, max_loss, error)
    return rated.filter(kept).select("doc.*")


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate every document by the quality rules."""
    return rule_verdicts(load(spark, base_dir, "documents"), load(spark, base_dir, "labels"))

"""Rule-based quality filter whose cutoffs come with a guarantee against rejecting good documents.

``quality_features`` measures each text with SQL functions only.
``fit_cutoffs`` takes documents labelled good or bad and tries whole rule sets
on them, from lax to strict. A set is proven for a stratum if an exact binomial
test shows that all its rules together reject fewer than ``max_loss`` of the
good documents. The first set that isn't proven ends the search, so every test
may use the stratum's whole error probability; the strata share one between
them (Bonferroni). The guarantee holds for the verdict, not just for each rule.

Defined cases: a null text has no words; a null stratum is a stratum of
its own; a stratum without enough labels to prove any rule set gets none,
so the measures reject nothing there; empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.blocks import documents
from barcast.session import ensure_checkpoint_dir

#: Shares in [0, 1]; high values speak against a text.
MEASURES = ("symbol_share", "shout_share", "repeat_share", "dup_line_share")
#: Cutoffs of the measures in the laxest and in the strictest rule set, and the number of sets, evenly spaced in ratio.
LAXEST, STRICTEST, SETS = (0.4, 0.9, 0.95, 0.95), (0.02, 0.05, 0.1, 0.2), 16
RULE_SETS = tuple(tuple(round(a * (b / a) ** (k / (SETS - 1)), 4) for a, b in zip(LAXEST, STRICTEST)) for k in range(SETS))
WORD_GAP = r"[ \t\n\x0B\f\r]+"


def _let(value: Column, body) -> Column:
    """body(value) with ``value`` worked out once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and \\t-\\r."""
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text.

    Windows are hashed and sorted with their positions, so equal windows
    are neighbours; a repeated window covers the words up to the next
    repeated one, three at most.
    """
    def windows(w):
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"),
                                              i.alias("i")))

    def repeated(s):
        return F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, k: F.struct(
                x["i"].alias("i"),
                (x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])).alias("same"))),
                lambda x: x["same"]), lambda x: x["i"]))

    def covered(p):
        return F.aggregate(F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(3)), F.lit(3))),
                           F.lit(0), lambda a, b: a + b)

    found = _let(F.sort_array(windows(words)), lambda s: _let(repeated(s), covered))
    return F.when(F.size(words) >= 4, found).otherwise(F.lit(0)).cast("long")


def quality_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts and shares that the rules judge, and drops the text.

    Adds n_words, word_chars (characters in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that repeat an earlier
    line), n_repeat_words (words in repeated three-word windows), n_shout
    (capital letters and exclamation marks), all long, and MEASURES.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    out = docs.withColumn("_words", words_of(t)).withColumn("_lines", lines)
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(t, F.lit(r"[\p{Lu}!]")).cast("long").alias("n_shout"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"))
    kept = [F.col(c) for c in docs.columns if c != text]
    out = out.select(*kept, F.explode(F.array(counts)).alias("_c")).select(*kept, "_c.*")
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return out.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "shout_share": share("n_shout", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"), "dup_line_share": share("n_dup_lines", "n_lines")})


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with n draws of probability p, summed in logarithms so that large n don't vanish."""
    odds = F.lit(p / (1 - p))
    start = F.struct((n * F.log1p(F.lit(-p))).alias("term"), (n * F.log1p(F.lit(-p))).alias("total"))

    def add(acc, i):
        term = acc["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(term, acc["total"]), F.least(term, acc["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, start, add, lambda acc: acc["total"]))


def fit_cutoffs(labelled: DataFrame, stratum: str, good: str, max_loss: float = 0.01,
                error: float = 0.05, rule_sets=RULE_SETS) -> DataFrame:
    """The strictest proven rule set of each stratum, as rows of (stratum, measure, cutoff).

    ``labelled`` has MEASURES, the stratum and a boolean column ``good``. A
    rule set is a cutoff for each measure and rejects documents with any
    measure above its own; each of ``rule_sets`` must reject all that the one
    before it does. A set is proven when it rejects so few good documents of
    the stratum that, if the true loss were ``max_loss``, as few would be seen
    with probability ``error / number of strata`` at most.
    """
    def rejects(cutoffs):
        return F.greatest(*[(F.col(m) > c).cast("long") for m, c in zip(MEASURES, cutoffs)])

    sums = labelled.groupBy(F.col(stratum).alias("stratum")).agg(
        F.sum(F.col(good).cast("long")).alias("n"),
        F.array(*[F.sum(F.col(good).cast("long") * rejects(cutoffs)) for cutoffs in rule_sets]).alias("lost"))
    share = error / max(sums.count(), 1)
    failed = F.filter(F.transform("lost", lambda x, i: F.when(
        (x > F.col("n") * max_loss) | (binomial_tail(x, F.col("n"), max_loss) > share), i)), lambda i: i.isNotNull())
    proven = F.coalesce(F.array_min(failed), F.lit(len(rule_sets)))
    table = F.array(*[F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(float(c)).alias("cutoff"))
                                for m, c in zip(MEASURES, cutoffs)]) for cutoffs in rule_sets])
    return sums.select("stratum", proven.alias("proven")).filter("proven > 0").select(
        "stratum", F.inline(F.get(table, F.col("proven") - 1)))


def apply_cutoffs(features: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Adds ``passed`` (no measure above its stratum's cutoff) and ``broken`` (names of the measures that are)."""
    rules = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("_rules"))
    rules = rules.withColumnRenamed("stratum", "_stratum")
    out = features.join(F.broadcast(rules), F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    broken = F.array_compact(F.array(*[
        F.when(F.col(m) > F.try_element_at("_rules", F.lit(m)), F.lit(m)) for m in MEASURES]))
    out = out.withColumn("broken", broken).drop("_rules", "_stratum")
    return out.withColumn("passed", F.size("broken") == 0)


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", keep=()) -> DataFrame:
    """Features and verdict of every document; cutoffs are fitted on the rows that ``labels`` marks (quality 0 or 1).

    ``keep`` names further columns to carry along.

    The measures are written once to the shared checkpoint folder, where
    both the fit and the verdict read them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = quality_features(docs.select("doc_id", F.col(stratum).alias("_by"), "text", *keep)).checkpoint()
    marks = labels.filter(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("_good"))
    cutoffs = fit_cutoffs(measured.join(marks, "doc_id"), "_by", "_good")
    return apply_cutoffs(measured, cutoffs, "_by").drop("_by")


def base_failed() -> Column:
    """True for texts under 50 words and for texts of which more than half is repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of the corpus."""
    judged = judge(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & F.col("passed")).alias("kept"), "broken")

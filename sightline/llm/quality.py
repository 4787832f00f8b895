"""Quality rules with a verdict on the host a document came from.

A document fails the base rules when it is very short or mostly repeats itself.
Failures are counted per host; a host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to them, so a host with a handful of
documents is not judged on bad luck.  Documents of a host whose shrunk rate is
above the limit go, however good they look by themselves.

Everything runs on arrays inside one row, so a text is never spread over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import SPACES, let, load, materialize, words
from sightline.operators.sizes import fits_broadcast

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
RUN = 8               # words in a run that counts as a repeat
MAX_HOST_FAILURES = 0.5
PRIOR_WEIGHTS = (10.0, 1000.0)   # documents that the prior counts for, at least and at most


def repeated_words(parts: Column, run: int = RUN) -> Column:
    """How many words lie in a run of ``run`` words that occurs twice or more in the text."""
    def in_hashes(h: Column) -> Column:
        return let(F.transform(F.sequence(F.lit(0), F.size(h) - run),
                               lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(run)])),
                   lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0))
                                 .otherwise(covered(runs)))

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        return let(ordered, lambda o: let(
            F.sort_array(F.transform(
                F.filter(o, lambda x, i: F.get(o, i - 1)["run"].eqNullSafe(x["run"])
                         | F.get(o, i + 1)["run"].eqNullSafe(x["run"])),
                lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda a, i: F.least(F.lit(run), F.coalesce(F.get(at, i + 1) - a, F.lit(run)))),
                F.lit(0), lambda total, n: total + n)))

    return F.when(F.size(parts) < run, F.lit(0)).otherwise(
        let(F.transform(parts, lambda w: F.xxhash64(w)), in_hashes))


def text_measures(text: Column, run: int = RUN) -> Column:
    """The measures of one text as a struct of longs; NULL measures as an empty text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.regexp_replace(x, SPACES, "")) > 0)
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w, run).cast("long").alias("n_repeat_words")))


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def host_verdicts(judged: DataFrame, host: str, failed: str,
                  max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``host``, its documents and failures, the shrunk failure ``rate`` and ``rejected``.

    The prior is a beta distribution with the failure rate of all documents; it
    weighs as many documents as fits the hosts' differences beyond chance (method
    of moments), between ``PRIOR_WEIGHTS``.  NULL is a host like any other.
    """
    hosts = materialize(judged.groupBy(host).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col(failed)).alias("failures")))
    n, f = F.col("documents").cast("double"), F.col("failures").cast("double")
    sums = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(f).alias("f"),
                     F.sum(n * n).alias("nn"), F.sum(f * f / n).alias("ff")).first()
    total, (least, most) = sums["n"] or 1.0, PRIOR_WEIGHTS
    mean = (sums["f"] or 0.0) / total
    chance = mean * (1 - mean)
    beyond = (sums["ff"] or 0.0) - total * mean ** 2 - chance * (sums["hosts"] - 1)
    room = chance * (total - (sums["nn"] or 0.0) / total - (sums["hosts"] - 1))
    weight = min(max(room / beyond - 1, least), most) if beyond > 0 else most
    shrunk = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    return hosts.withColumn("rate", shrunk).withColumn("rejected", F.col("rate") > max_failures)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    One row per input row with ``id``, ``host``, the measures of
    :func:`text_measures`, and the verdicts.  NULL and empty texts have no words
    and fail.  An empty table gives an empty result, and other columns of
    ``docs`` are ignored, whatever their names.
    """
    judged = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"),
                    text_measures(F.col(text_col)).alias("m"))
            .select("id", "host", "m.*")
            .withColumn("base_failed", fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))))
    rejected = (host_verdicts(judged, "host", "base_failed", max_failures)
                .where("rejected").select(F.col("host").alias("bad_host"), F.lit(True).alias("bad")))
    if fits_broadcast(rejected):
        rejected = F.broadcast(rejected)
    return (judged.join(rejected, F.col("host").eqNullSafe(F.col("bad_host")), "left")
                  .withColumn("kept", ~F.col("base_failed") & F.col("bad").isNull())
                  .drop("bad_host", "bad"))


def good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                   max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and come from no rejected host.

    The rules are applied to each row again instead of joining verdicts to it,
    so texts are not shuffled and ids need not be unique.
    """
    measures = text_measures(F.col(text_col))
    failed = let(measures, lambda m: fails_base_rules(m["n_words"], m["n_repeat_words"]))
    rejected = (host_verdicts(docs.select(F.col(host_col).alias("host"), failed.alias("failed")),
                              "host", "failed", max_failures)
                .where("rejected").select(F.col("host").alias("__bad_host")))
    if fits_broadcast(rejected):
        rejected = F.broadcast(rejected)
    return docs.where(~failed).join(rejected, F.col(host_col).eqNullSafe(F.col("__bad_host")), "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return judge_documents(load(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept")

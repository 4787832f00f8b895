"""Mixing sources to target weights.

The corpus is to hold each source in proportion to its weight, but no text more
than ``max_epochs`` times.  Targets are found by capped water-filling: sources
whose share exceeds their cap are clamped to it and the excess is shared out
among the others by weight, until none is above.  A source then takes every
document as often as its target holds the whole source, and a seeded random
part of its documents once more to fill the rest.

The random part is the documents whose hash is up to a limit, as long as they fit
into the rest, and then a few more, each chosen by its size to fill what is still
missing.  The limit is found from totals per hash range and source, and only the one
range it falls into is looked at row by row, so a source with a third of the corpus
is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import count_words, hashed_order, load, materialize
from sightline.operators.sizes import fits_broadcast
from sightline.operators.ranking import add_rank

MAX_EPOCHS = 3
SEED = 17
FILLERS = 4           # documents per source that are chosen by their size
_RANGE_BITS = 10      # each source is cut into 2**10 hash ranges


def fill_targets(sources: DataFrame, total: int, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    Every source below its cap gets the same amount per unit of weight.  That
    level only rises from round to round, and one aggregation gives the next.
    """
    cap = F.col("source_size") * max_epochs
    level, clamped = 0.0, -1
    while True:
        over = F.lit(level) * F.col("weight") > cap if clamped >= 0 else F.lit(False)
        state = sources.agg(F.count_if(over).alias("clamped"),
                            F.coalesce(F.sum(F.when(over, cap)), F.lit(0)).alias("taken"),
                            F.sum(F.when(~over, F.col("weight"))).alias("free")).first()
        if state["clamped"] == clamped or not state["free"]:
            break
        level, clamped = (total - state["taken"]) / state["free"], state["clamped"]
    level = level if state["free"] else float("inf")
    filled = F.least(F.lit(level) * F.col("weight"), cap.cast("double"))
    return sources.withColumn("target", F.when(F.col("source_size") == 0, F.lit(0.0)).otherwise(filled))


def _matched(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the plan of their ``source``; NULL is a source of its own."""
    plan = plan.withColumnRenamed("source", "__source")
    if fits_broadcast(plan):
        plan = F.broadcast(plan)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def mixing_plan(sized: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often each source is taken: ``whole`` times, plus rows with ``draw`` up to ``upto`` or in ``fillers``.

    ``sized`` has ``source``, ``size`` and ``draw`` (a random long per row);
    ``weights`` has one ``weight`` above 0 per ``source``.
    """
    hash_range = F.shiftright("draw", 64 - _RANGE_BITS).alias("range")
    ranges = materialize(sized.groupBy("source", hash_range).agg(F.sum("size").alias("size")))
    sources = materialize(_matched(
        ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    plan = (fill_targets(sources, total, max_epochs)
            .withColumn("whole", F.when(F.col("source_size") > 0,
                                        F.floor(F.col("target") / F.col("source_size")))
                                  .otherwise(0).cast("long"))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    plan = materialize(plan)

    up_to_here = Window.partitionBy("source").orderBy("range")
    edge = (_matched(ranges.withColumn("before", F.sum("size").over(up_to_here) - F.col("size")),
                     plan.select("source", "rest"))
            .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size")))
            .select("source", F.col("range").alias("edge"), (F.col("rest") - F.col("before")).alias("need")))
    edge = materialize(edge)
    in_edge = _matched(sized.withColumn("range", hash_range), edge).where("range = edge")
    in_order = Window.partitionBy("source").orderBy("draw")
    fits = F.col("so_far") <= F.col("need")
    limits = materialize(
        in_edge.withColumn("so_far", F.sum("size").over(in_order)).groupBy("source", "edge", "need")
               .agg(F.max(F.when(fits, F.col("draw"))).alias("last"),
                    F.max(F.when(fits, F.col("so_far"))).alias("held"))
               .select("source", (F.col("need") - F.coalesce("held", F.lit(0))).alias("missing"),
                       F.coalesce("last", F.when(F.col("edge") > -(1 << (_RANGE_BITS - 1)),
                                                 F.shiftleft("edge", 64 - _RANGE_BITS) - 1)).alias("upto")))
    limits = limits.withColumn("fillers", F.lit(None).cast("array<bigint>"))
    for left in reversed(range(FILLERS)):
        limits = materialize(_with_filler(limits, sized, only_smaller=left > 0))
    drawn = limits.select(F.col("source").alias("__edge_source"), "upto", "fillers")
    return materialize(plan.join(drawn, F.col("source").eqNullSafe(F.col("__edge_source")), "left")
                           .drop("__edge_source", "rest"))


def _with_filler(limits: DataFrame, sized: DataFrame, only_smaller: bool) -> DataFrame:
    """One more document per source: the one whose size is nearest to what is missing, if it helps."""
    off = F.abs(F.col("size") - F.col("missing"))
    helps = (F.col("size") > 0) & (F.col("size") <= F.col("missing") if only_smaller else off < F.col("missing"))
    chosen = (_matched(sized, limits).where(~_drawn() & helps)
              .groupBy("source").agg(F.min(F.struct(off, "draw", "size")).alias("best")))
    return (limits.join(chosen.withColumnRenamed("source", "__chosen"),
                        F.col("source").eqNullSafe(F.col("__chosen")), "left")
                  .select("source", "upto", (F.col("missing") - F.coalesce("best.size", F.lit(0))).alias("missing"),
                          F.concat(F.coalesce("fillers", F.array().cast("array<bigint>")),
                                   F.array_compact(F.array("best.draw"))).alias("fillers")))


def _drawn() -> Column:
    """Whether a row joined with its source's plan is in the random part."""
    return (F.coalesce(F.col("draw") <= F.col("upto"), F.lit(False))
            | F.coalesce(F.array_contains("fillers", F.col("draw")), F.lit(False)))


def repetitions() -> Column:
    """How often a row joined with its source's plan is taken."""
    return F.col("whole") + _drawn().cast("long")


def repeating_weights(sources: DataFrame, pattern: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for a table of distinct ``source``: the pattern over their order by code point, NULL last."""
    ranked = add_rank(sources, [F.col("source").asc_nulls_last()], "place")
    turn = (F.col("place") - 1) % len(pattern)
    return ranked.select("source", F.element_at(F.array(*map(F.lit, pattern)), (turn + 1).cast("int"))
                                    .alias("weight"))


def sized_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str,
                    seed: int = SEED) -> DataFrame:
    return materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"), hashed_order(F.col(id_col), seed=seed).alias("draw")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with its own columns.

    Documents taken zero times are left out.  NULL and empty texts have size 0
    and go by their hash like any other; a source without words is not taken.
    An empty table gives an empty one.  The same rows and seed give the same mix.
    """
    sized = sized_documents(docs, id_col, text_col, source_col, seed)
    plan = mixing_plan(sized, repeating_weights(sized.select("source").distinct()), max_epochs)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                       hashed_order(F.col(id_col), seed=seed).alias("draw"))
    taken = _matched(rows, plan.select("source", "whole", "upto", "fillers"))
    return (taken.where(repetitions() > 0)
                 .select("row", F.explode(F.sequence(F.lit(1), repetitions().cast("int"))))
                 .select("row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    sized = sized_documents(load(spark, tables_dir, "documents"), "doc_id", "text", "source")
    plan = mixing_plan(sized, repeating_weights(sized.select("source").distinct()))
    return _matched(sized, plan).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * repetitions()).alias("taken"))

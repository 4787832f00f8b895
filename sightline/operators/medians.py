"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FAR = 1e15


def medians(counts: DataFrame, by: str, value: str, n: str, step: float = 0.001) -> DataFrame:
    """``by`` and the ``median`` of its values, each row standing for ``n`` equal ones.

    With an even number of values it is the mean of the two in the middle.  Values
    must not be NULL or NaN; NULL is a group like any other.

    Values are first counted in slots that are ``step`` wide, which tells the slot
    that holds the middle, and only the values of that slot are put in order.  So a
    group with a large share of the rows is never gathered in one task.
    """
    slot = F.floor(F.least(F.greatest(F.col(value) / step, F.lit(-_FAR)), F.lit(_FAR)))
    data = (counts.groupBy(F.col(by).alias("by"), slot.alias("slot"), F.col(value).cast("double").alias("value"))
                  .agg(F.sum(n).alias("n")))
    slots = data.groupBy("by", "slot").agg(F.sum("n").alias("held"))
    whole = Window.partitionBy("by")
    slots = (slots.withColumn("upto", F.sum("held").over(whole.orderBy("slot")))
                  .withColumn("total", F.sum("held").over(whole)))
    middle = F.array_distinct(F.array(F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1))
    hits = (slots.select(F.col("by").alias("__by"), F.col("slot").alias("__slot"), "upto",
                         (F.col("upto") - F.col("held")).alias("before"), F.explode(middle).alias("rank"))
                 .where((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("upto"))).drop("upto"))
    inside = data.join(hits, F.col("by").eqNullSafe(F.col("__by")) & (F.col("slot") == F.col("__slot")))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("by", "slot", "rank").orderBy("value"))
    return (inside.withColumn("upto", upto)
                  .where((F.col("upto") - F.col("n") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
                  .groupBy("by").agg(F.avg("value").alias("median")).withColumnRenamed("by", by))

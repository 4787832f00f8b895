"""Rules between items that occur together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import checkpoint_dir

RULE_SCHEMA = "antecedent array<string>, consequent string, baskets long, confidence double, lift double"


def association_rules(baskets: DataFrame, items: str, one_in: int) -> DataFrame:
    """A rule for each item of every set of items that at least one in ``one_in`` baskets holds.

    ``items`` is an array of different texts.  ``baskets`` counts those that hold the
    whole set, ``confidence`` is their share of the baskets that hold the ``antecedent``,
    and ``lift`` compares it with the ``consequent``'s share of all baskets.  Sets may
    have any size; they are grown item by item, and rare ones are not grown further.
    """
    checkpoint_dir(baskets.sparkSession)
    baskets = baskets.select(items).checkpoint(eager=True)      # read several times
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame([], RULE_SCHEMA)
    least = -(-total // one_in)
    # Half a basket less, so that rounding cannot move the limit.
    model = FPGrowth(itemsCol=items, minSupport=(least - 0.5) / total, minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("baskets"), "confidence", "lift")

"""Validation errors that occur together on the same lines.

Frequent sets come from FP-growth over the kinds of error on each line. How many lines
and files show a set is then counted on what lines have in common: each file's
different combinations of errors, with their number of lines.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.session import stored

COLUMNS = "kinds array<string>, lines bigint, files bigint, lift double"


def error_kind(error: Column) -> Column:
    """An error without the value that it names."""
    return F.when(error.startswith("Invalid"), F.substring_index(error, ":", 1)).otherwise(error)


def error_sets(issues: DataFrame, min_share: float = 1 / 2000) -> DataFrame:
    """COLUMNS of each set of two or more kinds that at least `min_share` of all lines show together.

    `issues` has ``source_file, errors`` of every line, valid ones included. Lift tells how
    many times more lines there are than if the kinds were independent.
    """
    kinds = F.array_sort(F.array_distinct(F.transform("errors", error_kind)))
    found = stored(issues.select("source_file", kinds.alias("kinds")), "error-kinds")
    combinations = found.groupBy("source_file", "kinds").agg(F.count(F.lit(1)).alias("n"))
    total, several = found.agg(F.count(F.lit(1)), F.count_if(F.size("kinds") > 1)).first()
    if not several:
        return issues.sparkSession.createDataFrame([], COLUMNS)
    least = max(1, math.ceil(min_share * total - 1e-9))
    mined = FPGrowth(itemsCol="kinds", minSupport=min(1.0, (least - 0.5) / several)).fit(found.where(F.size("kinds") > 1)).freqItemsets
    sets = mined.where((F.size("items") > 1) & (F.col("freq") >= least)).select(F.array_sort("items").alias("set"))

    single = combinations.select(F.explode("kinds").alias("kind"), "n").groupBy("kind").agg((F.sum("n") / total).alias("share"))
    expected = sets.select("set", F.explode("set").alias("kind")).join(single, "kind").groupBy("set").agg((F.product("share") * total).alias("expected"))
    # A line that shows a set shows its first kind, so only those are compared.
    shown = combinations.select("source_file", "kinds", "n", F.explode("kinds").alias("first")).join(expected.withColumn("first", F.get("set", F.lit(0))), "first")
    inside = F.size(F.array_except("set", "kinds")) == 0
    return shown.where(inside).groupBy(F.col("set").alias("kinds")).agg(
        F.sum("n").alias("lines"), F.count_distinct("source_file").alias("files"), (F.sum("n") / F.first("expected")).alias("lift")
    )

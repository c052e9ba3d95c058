"""Rollups that batches of new claims keep current, distinct counts included.

Each batch stores what it adds: per group its claims and spend, and the patients (or
other members) that no earlier batch had in that group. A rollup is the sum of these
shares, so older claims are never read again. A batch that is replayed replaces its
own shares and looks at earlier batches alone, which gives the same result.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import CENTS
from claimflow.operators.enrich import AVG_AMOUNT
from claimflow.sources.tables import read_or_empty

PARTITIONS = ["service_year", "service_month", "batch_id"]
#: Groups of each rollup, and the columns whose different values it counts.
ROLLUPS = {
    "monthly": (["service_year", "service_month", "diagnosis_category"], {"unique_patients": "patient_id"}),
    "provider": (["provider_id", "service_year", "service_month"], {"unique_patients": "patient_id", "diagnosis_variety": "diagnosis_category"}),
}


def _replace(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace the partitions that `df` has rows of.

    Rows are first dealt by month. Claims of a batch go back many months, and each task
    would otherwise write a file for each of them."""
    df.hint("rebalance", *PARTITIONS[:2]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def update_rollup(claims: DataFrame, batch_id: int, store: str, name: str) -> None:
    """Add a batch of `claims` (with calendar and categories) to the rollup `name` under `store`."""
    keys, counted = ROLLUPS[name]
    shares_path, members_path = f"{store}/rollup_shares/{name}", f"{store}/rollup_members/{name}"
    months = claims.select("service_year", "service_month").distinct().collect()
    if not months:
        return
    touched: Column = reduce(or_, ((F.col("service_year") == row[0]) & (F.col("service_month") == row[1]) for row in months))
    number = F.lit(batch_id).cast("bigint").alias("batch_id")

    seen = reduce(DataFrame.unionByName, (claims.select(*keys, F.lit(what).alias("what"), F.col(column).alias("member")).distinct() for what, column in counted.items()))
    seen = seen.where("member IS NOT NULL").select("*", number)
    earlier = read_or_empty(claims.sparkSession, members_path, seen.schema).where(touched & (F.col("batch_id") < batch_id))
    _replace(seen.join(earlier, [*keys, "what", "member"], "left_anti").select(seen.columns), members_path, PARTITIONS)

    own = F.col("batch_id") == batch_id
    new = read_or_empty(claims.sparkSession, members_path, seen.schema).where(touched & own)
    new = new.groupBy(*keys).agg(*(F.count_if(F.col("what") == what).alias(what) for what in counted))
    shares = claims.groupBy(*keys).agg(F.count(F.lit(1)).alias("claim_count"), F.sum("amount").cast(CENTS).alias("total_amount"))
    shares = shares.join(new, keys, "left").fillna(0, list(counted)).select("*", number)
    _replace(shares, shares_path, PARTITIONS)

    upto = read_or_empty(claims.sparkSession, shares_path, shares.schema).where(touched & (F.col("batch_id") <= batch_id))
    claim_count, total = F.sum("claim_count"), F.sum("total_amount")
    rollup = upto.groupBy(*keys).agg(
        claim_count.alias("claim_count"), total.cast(CENTS).alias("total_amount"), (total / claim_count).cast(AVG_AMOUNT).alias("avg_amount"), *(F.sum(what).alias(what) for what in counted)
    )
    _replace(rollup if name == "monthly" else rollup.drop("avg_amount"), f"{store}/rollups/{name}", PARTITIONS[:2])

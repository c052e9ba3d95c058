"""Warehouse tables for analysts: one fact per curated claim, and four dimensions.

Each dimension gives every value a number that it keeps for good. A load first
adds the values it hasn't seen to the dimensions, then writes all facts to a folder
of their own, and at last names this folder as the current one. A load that breaks
off leaves the facts as they were; the values it added already are simply known to
the next.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.categories import diagnosis_category
from claimflow.operators.joins import join_checked
from claimflow.plans.curated import claims_upsert
from claimflow.session import scratch_path
from claimflow.sources import sinks
from claimflow.sources.tables import read_or_empty

#: Dimensions and the claim column that each one numbers.
DIMENSIONS = {"patient": "patient_id", "provider": "provider_id", "diagnosis": "diagnosis_code", "procedure": "procedure_code"}
FACTS = (
    "claim_id string, patient_key bigint, provider_key bigint, diagnosis_key bigint, procedure_key bigint, "
    "date_key int, amount decimal(10,2), status string"
)


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    more = ", diagnosis_category string" if name == "diagnosis" else ""
    return read_or_empty(spark, f"{root}/dim_{name}", f"{name}_key bigint, {DIMENSIONS[name]} string{more}")


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts of the last finished load."""
    last = read_or_empty(spark, f"{root}/loads", "folder string, loaded_at timestamp", "json").orderBy(F.desc("loaded_at")).first()
    return spark.read.schema(FACTS).parquet(f"{root}/{last['folder']}") if last else spark.createDataFrame([], FACTS)


def value_key(column: str, attempt: int = 0) -> Column:
    """The key that a value gets, if no other value has it; further attempts give other keys."""
    return F.xxhash64(column, *[F.lit(attempt)] * (attempt > 0))


def add_values(claims: DataFrame, root: str, name: str) -> DataFrame:
    """Give each value of `claims` that the dimension lacks a key; returns the dimension.

    Null and '' are values of their own. A key is the hash of its value. Of values with
    the same hash one gets it, and the others try again with another hash.
    """
    spark, column, key = claims.sparkSession, DIMENSIONS[name], f"{name}_key"

    def unknown(values: DataFrame, known: DataFrame) -> DataFrame:
        return values.join(known.select(F.col(column).alias("_known")), values[column].eqNullSafe(F.col("_known")), "left_anti")

    known = read_dimension(spark, root, name)
    before = known.count()
    new = unknown(claims.select(column).distinct(), known).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wanted, attempt = before + new.count(), 0
        while known.count() < wanted:
            keyed = (unknown(new, known) if attempt else new).withColumn(key, value_key(column, attempt))
            free = keyed.dropDuplicates([key]).join(known.select(key), key, "left_anti").select(key, column)
            if name == "diagnosis":
                free = free.withColumn("diagnosis_category", diagnosis_category(F.col(column)))
            free.write.mode("append").parquet(f"{root}/dim_{name}")
            known, attempt = read_dimension(spark, root, name), attempt + 1
        return known
    finally:
        new.unpersist()


def facts_of(claims: DataFrame, root: str) -> DataFrame:
    """The facts of `claims`, whose values are all in the dimensions afterwards.

    Keys are computed, so the claims aren't shuffled. Only keys that aren't the hash of
    their value are looked up: those of values that shared a hash, and the counted ones
    of older warehouses.
    """
    facts = claims
    for name, column in DIMENSIONS.items():
        key, computed = f"{name}_key", value_key(column)
        others = add_values(claims, root, name).where(F.col(key) != computed).select(F.col(column).alias("_value"), F.col(key).alias("_key"))
        if others.isEmpty():
            facts = facts.withColumn(key, computed)
        else:
            facts = join_checked(facts, others, claims[column].eqNullSafe(others["_value"]), "left")
            facts = facts.withColumn(key, F.coalesce("_key", computed)).drop("_value", "_key")
    date_key = F.date_format("service_date", "yyyyMMdd").cast("int").alias("date_key")
    return facts.select("claim_id", *[f"{name}_key" for name in DIMENSIONS], date_key, "amount", "status")


def load_warehouse(claims: DataFrame, root: str) -> DataFrame:
    """Load the curated `claims` (one row per claim id) into the tables under `root`; returns the facts."""
    spark, folder = claims.sparkSession, f"fact_claims/{uuid.uuid4().hex}"
    facts_of(claims, root).write.parquet(f"{root}/{folder}")
    sinks.append_json(spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("loaded_at")), f"{root}/loads")
    return read_facts(spark, root)


def claims_warehouse_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the curated claims table and load it into warehouse tables; returns the facts."""
    return load_warehouse(claims_upsert(spark, tables_dir), root or scratch_path(spark, "warehouse"))

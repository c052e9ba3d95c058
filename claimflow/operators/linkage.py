"""Claims that were submitted again under another claim id.

Claims equal in all of `FIELDS` are one class, so copies don't multiply. Two classes are
compared when they agree in at least four of the six fields. Every choice of four holds
one of the sets in `BLOCKS`, so such a pair shares at least one block.
How much each field tells is learned from the data: chance agreement from random
pairs, agreement of resubmissions by expectation maximisation over how often each
pattern of agreement occurs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.session import stored

FIELDS = ("patient_id", "provider_id", "service_date", "amount", "diagnosis_code", "procedure_code")
#: Fields in which two claims must agree to be compared.
AGREE = 4
#: Sets of fields that claims in one block have in common. Few are needed, as two or three telling fields stand for several choices of four.
BLOCKS = (
    ("patient_id", "amount"),
    ("patient_id", "service_date"),
    ("patient_id", "provider_id", "diagnosis_code", "procedure_code"),
    ("provider_id", "service_date", "amount"),
    ("amount", "diagnosis_code", "procedure_code"),
    ("provider_id", "service_date", "diagnosis_code", "procedure_code"),
)
#: How two values compare.
EQUAL, CLOSE, MISSING, DIFFERENT = range(4)
#: Random pairs that show how often values agree by chance.
RANDOM_PAIRS = 20_000
SEED = 11
ROUNDS = 100


def comparison(name: str) -> Column:
    """How field `name` of the two claims ``a`` and ``b`` compares."""
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    if name == "service_date":
        close = F.abs(F.date_diff(a, b)) <= 7
    elif name == "amount":
        close = F.greatest(a, b) <= F.least(a, b) * 1.1
    else:
        close = F.levenshtein(a, b, 1) == 1
    return F.when(a.eqNullSafe(b), EQUAL).when(a.isNull() | b.isNull(), MISSING).when(close, CLOSE).otherwise(DIFFERENT)


def pattern() -> Column:
    return F.concat(*(comparison(name).cast("string") for name in FIELDS))


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """``a, b, pattern``: pairs of classes that agree in `AGREE` fields, the smaller id first, each pair once.

    `classes` has a number ``id`` for each class. Blocks hold numbers alone; the fields
    are fetched for the few pairs that share a block.
    """
    keys = F.array(*(F.xxhash64(F.lit(i), *(F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in some)) for i, some in enumerate(BLOCKS)))
    placed = classes.select("id", F.explode(keys).alias("key"))
    a, b = (placed.withColumnRenamed("id", f"{side}_id") for side in "ab")
    pairs = a.join(b, "key").where("a_id < b_id").select("a_id", "b_id").distinct()
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(f"{side}_id"), F.struct("claim_id", *FIELDS).alias(side)), f"{side}_id")
    equal = F.length("pattern") - F.length(F.replace("pattern", F.lit(str(EQUAL)), F.lit("")))
    first, second = F.least("a.claim_id", "b.claim_id"), F.greatest("a.claim_id", "b.claim_id")
    return pairs.select(first.alias("a"), second.alias("b"), pattern().alias("pattern")).where(equal >= AGREE)


def chance_levels(classes: DataFrame) -> np.ndarray:
    """For each field, how often two unrelated claims compare in each way."""
    size = classes.count()
    some = classes.where(F.rand(SEED) < RANDOM_PAIRS / max(size, 1)).select(F.struct(*FIELDS).alias("claim")).limit(2 * RANDOM_PAIRS)
    rows = [row["claim"] for row in some.collect()]
    np.random.default_rng(SEED).shuffle(rows)
    schema = ", ".join(f"{side} {some.schema['claim'].dataType.simpleString()}" for side in "ab")
    pairs = classes.sparkSession.createDataFrame(list(zip(rows, rows[1:])), schema).groupBy(pattern().alias("pattern")).count().collect()
    return shares([row["pattern"] for row in pairs], np.array([row["count"] for row in pairs], float))


def shares(patterns: list[str], weights: np.ndarray) -> np.ndarray:
    """Share of each way of comparing, by field; none is quite impossible."""
    found = np.full((len(FIELDS), 4), 0.1)
    for one, weight in zip(patterns, weights):
        for field, level in enumerate(one):
            found[field, int(level)] += weight
    return found / found.sum(axis=1, keepdims=True)


def likelihood(patterns: list[str], levels: np.ndarray) -> np.ndarray:
    """How likely each pattern is among pairs that are compared at all, if fields compare independently."""
    chance = lambda one: np.prod([levels[field, int(level)] for field, level in enumerate(one)])
    compared = ("".join(one) for one in product("0123", repeat=len(FIELDS)) if one.count(str(EQUAL)) >= AGREE)
    return np.array([chance(one) for one in patterns]) / sum(map(chance, compared))


def match_probabilities(counts: dict[str, int], by_chance: np.ndarray) -> dict[str, float]:
    """How likely pairs with each pattern are the same claim, given how many pairs have it."""
    patterns, weights = list(counts), np.array(list(counts.values()), float)
    unrelated = likelihood(patterns, by_chance)
    same = np.array([[0.85, 0.1, 0.04, 0.01]] * len(FIELDS))
    share = 0.5
    for _ in range(ROUNDS):
        related = share * likelihood(patterns, same)
        match = related / (related + (1 - share) * unrelated)
        share = np.clip((weights * match).sum() / weights.sum(), 1e-6, 1 - 1e-6)
        same = shares(patterns, weights * match)
    return dict(zip(patterns, match.tolist()))


def linked_claims(claims: DataFrame, least: float = 0.5) -> DataFrame:
    """``claim_id, linked_claim_id, match_probability``: pairs of claims that are the same, the smaller id first.

    `claims` has one row per claim id. Of claims equal in all fields, each is linked to
    the smallest id, and that one to others. Null equals null.
    """
    claims = stored(claims.select("claim_id", *FIELDS), "claims-to-link")
    classes = claims.groupBy(*FIELDS).agg(F.min("claim_id").alias("claim_id"), F.count(F.lit(1)).alias("members"))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "claim-classes")
    pairs = candidate_pairs(classes).persist()
    try:
        counts = {row["pattern"]: row["count"] for row in pairs.groupBy("pattern").count().collect()}
        found = match_probabilities(counts, chance_levels(classes)) if counts else {}
        likely = claims.sparkSession.createDataFrame([(one, p) for one, p in found.items() if p >= least], "pattern string, match_probability double")
        near = pairs.join(F.broadcast(likely), "pattern").select(F.col("a").alias("claim_id"), F.col("b").alias("linked_claim_id"), "match_probability")
        several = classes.where("members > 1").select(F.col("claim_id").alias("first"), F.struct(*FIELDS).alias("values"))
        copies = claims.select(F.col("claim_id").alias("linked_claim_id"), F.struct(*FIELDS).alias("values")).join(several, "values").where("first < linked_claim_id")
        links = near.unionByName(copies.select(F.col("first").alias("claim_id"), "linked_claim_id", F.lit(1.0).alias("match_probability")))
        return stored(links, "linked-claims")
    finally:
        pairs.unpersist()

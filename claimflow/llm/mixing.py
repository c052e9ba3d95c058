"""Mix sources to target weights by Poisson replication.

A source should make up a given share of the mixed corpus, measured in bytes of
text. From its size follows its mean repetition rate. Each document then gets a
number of copies from the Poisson distribution with that mean: a number drawn by
hashing the seed and the id is looked up in the distribution's cumulative sums.
Documents of a source with rate 0.5 appear about every second time, those with
rate 3 about three times, and a run repeated with the same seed gives the same
corpus. Copies are then shuffled over the whole corpus.

All of it is DataFrame expressions. The rates are one small row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.common import documents, hash_share
from claimflow.operators.joins import join_checked

#: Target shares follow source sizes to this power: 1 keeps the natural mix, 0 makes all sources equal.
FLATTEN = 0.7


def flattened_weights(docs: DataFrame, power: float = FLATTEN) -> DataFrame:
    """Target weights (``source, weight``) that lift small sources and lower large ones."""
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length("text")).alias("bytes"))
    return sizes.select("source", F.pow(F.coalesce("bytes", F.lit(0)).cast("double"), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """Mean copies per document of each source in `weights` (``source, weight``).

    The mixed corpus has `epochs` times the bytes of `docs`, split by weight over
    the sources that have any text. A source without a weight gets rate zero.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length("text")).alias("bytes"))
    asked = weights.select(F.col("source").alias("asked"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    both = sizes.join(asked, F.col("source").eqNullSafe(F.col("asked"))).where("bytes > 0 AND weight > 0")
    weight, total = both.agg(F.sum("weight")).first()[0] or 1.0, sizes.agg(F.sum("bytes")).first()[0] or 0
    return both.select("source", (F.col("weight") / weight * total * epochs / F.col("bytes")).alias("rate"))


def cumulative_poisson(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... as an array, up to where it can't be told from 1.

    Terms are computed from logarithms, so large rates work as well.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.array_append(state["sums"], total).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["sums"])


def mix(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 7) -> DataFrame:
    """The mixed corpus: columns of `docs` and ``copy`` (1, 2, ...), in random order.

    Documents with null source form a source of their own. A source without text
    or weight contributes nothing. Rows that share a ``doc_id`` get equal counts.
    A column of `docs` that already has the name ``copy`` is replaced.
    """
    rates = repetition_rates(docs, weights, epochs).select(
        F.col("source").alias("rate_source"), cumulative_poisson(F.col("rate")).alias("sums")
    )
    drawn = join_checked(docs, rates, docs["source"].eqNullSafe(rates["rate_source"]), "inner")
    copies = F.size(F.filter(rates["sums"], lambda p: p <= hash_share(seed, docs["doc_id"])))
    kept = [docs[name] for name in docs.columns if name != "copy"]
    copied = drawn.where(copies > 0).select(*kept, F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return copied.repartition(place).sortWithinPartitions(place)


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to flattened source weights, with whole texts, in random order."""
    docs = documents(spark, tables_dir)
    return mix(docs, flattened_weights(docs))

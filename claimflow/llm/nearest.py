"""Nearest vectors by inner product, found through a forest of random-projection trees.

**Forest.** Each level of a tree has a random direction. A node sends a vector left or
right by its product with that direction, cut at the median of the node's vectors in
a sample. Nodes too deep for the sample take the median of the whole sample, so
trees grow with the table while what is kept of them doesn't. Vectors get one more
component that makes all of them equally long; then the largest product belongs to
the nearest vector.

**Search.** A query goes down all trees through one priority queue: next comes the
branch, of whichever tree, whose cuts are closest to the query. How many leaves it
visits is measured: a few sampled queries are compared with all vectors, and the
search goes on for as many leaves as it takes to find `TARGET` of their neighbours.
Vectors with clear clusters need few leaves, pure noise needs most of them.

**Ranking.** Leaves lie side by side in groups. Each group takes its own rows and the
queries that visit it, computes exact products and passes on the best of each query.

Equal vectors count once: of each, only the smallest ids can be among the nearest,
and equal queries are searched once. Null or zero vectors and those with null or
non-finite components take no part; missing components count as zero.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.common import hash_share, stored

SEED = 7
TREES = 4
LEAF_ROWS = 512
#: Numbers in the vectors that one task holds to compare queries with.
GROUP_NUMBERS = 1 << 20
#: Numbers in the sampled vectors that the cuts are fitted on.
FITTED_NUMBERS = 1 << 22
#: Queries that the length of the search is measured on.
MEASURED_QUERIES = 100
#: Share of the true neighbours that measured queries must find.
TARGET = 0.95
#: A node needs so many sampled vectors for a median of its own.
OWN_MEDIAN = 16
VECTORS = "vector array<double>"
BEST = "query bigint, vec_id bigint, score double"


class Forest(NamedTuple):
    """Directions by tree and level, cuts by tree, level and node, and the longest vector's length."""

    directions: np.ndarray
    cuts: list[list[np.ndarray]]
    length: float

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def heights(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        """Products of indexed vectors with a tree's directions, one column per level."""
        missing = np.sqrt(np.maximum(self.length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        return np.hstack([vectors, missing[:, None]]) @ self.directions[tree].T

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(vectors), len(self.directions)), np.int64)
        for tree, cuts in enumerate(self.cuts):
            heights = self.heights(vectors, tree)
            for level, cut in enumerate(cuts):
                node = found[:, tree]
                found[:, tree] = 2 * node + (heights[:, level] >= cut[node if len(cut) > 1 else 0])
        return found

    def visits(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every (tree, leaf), those closest to the query first."""
        heights = (self.directions[:, :, :-1] @ query).tolist()
        waiting = [(0.0, tree, 0, 0) for tree in range(len(heights))]
        while waiting:
            away, tree, level, node = heapq.heappop(waiting)
            for level in range(level, self.depth):
                cut = self.cuts[tree][level]
                over = heights[tree][level] - cut[node if len(cut) > 1 else 0]
                right = over >= 0
                heapq.heappush(waiting, (max(away, abs(over)), tree, level + 1, 2 * node + (not right)))
                node = 2 * node + right
            yield tree, node


def grow(sample: np.ndarray, rows: int, length: float) -> Forest:
    """Trees for so many rows, with cuts fitted on a sample of them."""
    rng = np.random.default_rng(SEED)
    depth = max(0, int(np.ceil(np.log2(rows / LEAF_ROWS))))
    directions = rng.standard_normal((TREES, depth, sample.shape[1] + 1))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    forest = Forest(directions, [], length)
    for tree in range(TREES):
        heights, node, cuts = forest.heights(sample, tree), np.zeros(len(sample), np.int64), []
        for level in range(depth):
            height = heights[:, level]
            cut = np.median(height, keepdims=True)
            if len(sample) >= OWN_MEDIAN << level:
                order = np.lexsort((height, node))
                ends = np.searchsorted(node[order], np.arange((1 << level) + 1))
                own = height[order][np.minimum((ends[:-1] + ends[1:]) // 2, len(sample) - 1)]
                cut = np.where(np.diff(ends) >= OWN_MEDIAN // 2, own, cut)
            cuts.append(cut)
            node = 2 * node + (height >= cut[node if len(cut) > 1 else 0])
        forest.cuts.append(cuts)
    return forest


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal size as the rows of a matrix."""
    flat = column.flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)


def best_ids(queries: np.ndarray, vectors: np.ndarray, ids: list[list[int]], limit: int) -> Iterator[list[tuple[int, float]]]:
    """For each query, the (id, product) of its nearest, smaller ids first among equals."""
    products = queries @ vectors.T
    for query, row in zip(queries, products):
        some = np.argpartition(-row, limit - 1)[:limit] if len(row) > limit else np.arange(len(row))
        exact = np.einsum("ij,j->i", vectors[some], query)  # the same sum wherever a vector stands
        found = sorted((-score, one) for score, i in zip(exact.tolist(), some.tolist()) for one in ids[i])
        yield [(one, -score) for score, one in found[:limit]]


def best_batch(found: list[tuple[int, list[tuple[int, float]]]]) -> pa.RecordBatch:
    rows = [(query, one, score) for query, best in found for one, score in best]
    columns = zip(*rows) if rows else [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of all vectors that a search can use, equally long."""
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    found = vectors.where(sound).select("vec_id", vector.alias("vector"))
    size = found.agg(F.max(F.size("vector"))).first()[0] or 0
    return found.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))


def exact_neighbours(queries: np.ndarray, index: DataFrame, limit: int) -> DataFrame:
    """BEST of a few queries, by their place, from products with every vector."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield best_batch(list(enumerate(best_ids(queries, matrix(batch["vector"]), batch["ids"].to_pylist(), limit))))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return index.mapInArrow(compare, BEST).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).drop("rank")


def search_length(forest: Forest, queries: np.ndarray, index: DataFrame, limit: int) -> int:
    """How many leaves to visit so that these queries find `TARGET` of their true neighbours."""
    near = exact_neighbours(queries, index, limit)
    rows = near.join(index.select(F.explode("ids").alias("vec_id"), "vector"), "vec_id").select("query", "vector").toPandas()
    leaves = forest.leaves(np.stack(rows["vector"]))
    needed = []
    for query, places in rows.groupby("query").indices.items():
        wanted = defaultdict(set)
        for place in places.tolist():
            for tree, leaf in enumerate(leaves[place].tolist()):
                wanted[tree, leaf].add(place)
        missing = set(places.tolist())
        for visit, leaf in enumerate(forest.visits(queries[query]), 1):
            found = wanted.get(leaf, set()) & missing
            needed += [visit] * len(found)
            missing -= found
            if not missing:
                break
    return int(np.quantile(needed, TARGET, method="higher"))


def placed_rows(index: DataFrame, forest: Forest) -> DataFrame:
    """`index` with ``leaves``, one for each tree."""

    @F.arrow_udf("array<bigint>")
    def leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(list(forest.leaves(matrix(vectors))), pa.list_(pa.int64())) if len(vectors) else pa.array([], pa.list_(pa.int64()))

    return index.withColumn("leaves", leaves("vector"))


def visited_groups(queries: DataFrame, forest: Forest, visits: int, below: int) -> DataFrame:
    """``query, vector, tree, group, leaves``: the leaves to visit, by group. `below` levels lie under a group."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query", "vector", "tree", "group", "leaves"]
        kinds = [pa.int64(), pa.list_(pa.float64()), pa.int32(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            rows = []
            for query, vector in zip(batch["query"].to_pylist(), matrix(batch["vector"]) if len(batch) else []):
                groups = defaultdict(list)
                for _, (tree, leaf) in zip(range(visits), forest.visits(vector)):
                    groups[tree, leaf >> below].append(leaf)
                rows += [(query, vector, tree, group, leaves) for (tree, group), leaves in groups.items()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return queries.mapInArrow(search, f"query bigint, {VECTORS}, tree int, group bigint, leaves array<bigint>")


def rank_groups(rows: DataFrame, limit: int) -> DataFrame:
    """BEST of each query within each part of a group. In a part, the rows with ``ids`` come first, then its queries."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, leaves = None, [], {}
        for batch in batches:
            keys = list(zip(*(batch[name].to_pylist() for name in ("tree", "group", "part", "query"))))
            starts = [i for i, key in enumerate(keys) if not i or key[:3] != keys[i - 1][:3] or (key[3] is None) != (keys[i - 1][3] is None)]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                some, key = batch.slice(start, end - start), keys[start]
                if key[:3] != now:
                    now, held, leaves = key[:3], [], {}
                if key[3] is None:
                    held.append(some)
                    continue
                if held:
                    leaves = by_leaf(pa.Table.from_batches(held))
                    held = []
                yield best_batch(rank_queries(some, leaves, limit))

    ordered = rows.repartition("tree", "group", "part").sortWithinPartitions("tree", "group", "part", "query")
    return ordered.mapInArrow(rank, BEST)


def by_leaf(rows: pa.Table) -> dict[int, tuple[np.ndarray, list[list[int]]]]:
    """Vectors and ids of each leaf."""
    leaf, vectors, ids = rows["leaves"].combine_chunks().flatten().to_numpy(), matrix(rows["vector"].combine_chunks()), rows["ids"].to_pylist()
    order = np.argsort(leaf, kind="stable")
    edges = np.flatnonzero(np.diff(leaf[order])) + 1
    return {int(leaf[some[0]]): (vectors[some], [ids[i] for i in some]) for some in np.split(order, edges)}


def rank_queries(queries: pa.RecordBatch, leaves: dict, limit: int) -> list[tuple[int, list[tuple[int, float]]]]:
    """The nearest of each query among the leaves that it visits."""
    vectors, visitors = matrix(queries["vector"]), defaultdict(list)
    for i, visited in enumerate(queries["leaves"].to_pylist()):
        for leaf in visited:
            visitors[leaf].append(i)
    best = [[] for _ in range(len(vectors))]
    for leaf in visitors.keys() & leaves.keys():
        for i, found in zip(visitors[leaf], best_ids(vectors[visitors[leaf]], *leaves[leaf], limit)):
            best[i] = heapq.nsmallest(limit, best[i] + found, key=lambda one: (-one[1], one[0]))
    return list(zip(queries["query"].to_pylist(), best))


def nearest(vectors: DataFrame, is_query: Column, limit: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, its nearest other vectors.

    `vectors` has ``vec_id, embedding``. `is_query` tells which rows are queries.
    Scores are exact products; equal ones go by the smaller id. With no more than
    `limit` other vectors, all are returned.
    """
    spark = vectors.sparkSession
    found = stored(usable(vectors), "vectors")
    # One more than asked for, as a query may find itself.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    some = found.withColumn("copy", first).where(F.col("copy") <= limit + 1)
    index = stored(some.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    asked = found.where(is_query)
    queries = stored(asked.groupBy("vector").agg(F.min("vec_id").alias("query")), "distinct-queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, size, length = index.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    n_queries = queries.count()
    if not n_queries:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def sampled(df: DataFrame, size: int, of: int) -> np.ndarray:
        """About so many vectors, the same on each run."""
        picked = df.select("vector").where(hash_share(SEED, F.col("vector")) < size / of).toPandas()["vector"]
        return np.stack(picked if len(picked) else df.select("vector").limit(1).toPandas()["vector"])

    forest = grow(sampled(index, FITTED_NUMBERS // size + 1, rows), rows, length)
    visits = search_length(forest, sampled(queries, MEASURED_QUERIES, n_queries), index, limit + 1)
    group_rows = GROUP_NUMBERS // size + 1
    below = max(0, forest.depth - math.ceil(math.log2(rows / group_rows + 1)))

    placed = placed_rows(index, forest).select("ids", "vector", F.posexplode("leaves").alias("tree", "leaf"))
    placed = stored(placed.withColumn("group", F.shiftright("leaf", below)), "placed-vectors")
    # Groups that came out too large are dealt to several tasks, and so are copies of their queries.
    parts = placed.groupBy("tree", "group").agg(F.ceil(F.count(F.lit(1)) / (2 * group_rows)).cast("int").alias("parts"))
    members = placed.join(parts, ["tree", "group"]).select(
        "tree", "group", F.pmod(F.xxhash64("vector"), "parts").cast("int").alias("part"), F.lit(None).cast("bigint").alias("query"), "vector", F.array("leaf").alias("leaves"), "ids"
    )
    visitors = visited_groups(queries.select("query", "vector"), forest, visits, below).join(parts, ["tree", "group"]).select(
        "tree", "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "query", "vector", "leaves", F.lit(None).cast("array<bigint>").alias("ids")
    )
    best = rank_groups(members.unionByName(visitors), limit + 1).groupBy("query").agg(F.collect_set(F.struct((-F.col("score")).alias("away"), "vec_id")).alias("near"))

    others = F.filter(F.array_sort("near"), lambda one: one["vec_id"] != F.col("query_id"))
    matched = asked.withColumnRenamed("vec_id", "query_id").join(queries, "vector").select("query_id", "query").join(best, "query")
    ranked = matched.select("query_id", F.posexplode(F.slice(others, 1, limit)).alias("rank", "one"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "one.vec_id", (-F.col("one.away")).alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth vector, among all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0)

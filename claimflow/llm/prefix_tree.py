"""The tree of beginnings that chats share, to see which turns need computing once only.

A node stands for the first d turns of some chats; its members are all chats that
begin with them. The root (d = 0) has every chat as a member.

**Paths.** A turn is known by a digest of its role and text, 32 characters long, and
a chat by its path: the digests of its turns, one after another. Equal chats are
counted first, so that each path occurs once, however many chats share it.

**Burst tries.** Paths are dealt to shards by range. A shard throws its paths into one
container; a container that grows too large bursts into one for each next turn
under a trie head. The remaining containers are sorted. Taken in order, paths next
to each other share all the nodes they can, so one sweep lays out the tree.

**Edges.** A node on a shard's first or last path may go on in the next shard. There
are few of those: their shares are added up, and one pass from the deepest up
completes their totals.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimflow.llm.common import joined_digests, stored

#: Characters of a path for each turn.
TURN = 32
#: Paths that a container holds before it bursts.
CONTAINER = 256
#: Turns of all paths in a shard, on average.
SHARD_TURNS = 1 << 20
TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
SHARES = "key string, parent_key string, conv_id bigint, parent_conv_id bigint, depth bigint, last_chars bigint, ends_id bigint, " + ", ".join(
    f"{name} bigint" for name in TOTALS
)
FIELDS = [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, SHARES.split(","))]


def turn_steps(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, step``: each turn's digest with its length in code points. Null roles and texts count as empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.left(F.sha2(F.concat(F.md5(role), text), 256), F.lit(TURN))
    return turns.select("conv_id", "turn", F.struct(digest.alias("digest"), F.char_length(text).cast("bigint").alias("chars")).alias("step"))


def chat_paths(steps: DataFrame) -> DataFrame:
    """``conv_id, path, chars``: the steps of each chat in order of ``turn`` (null first), then of their digests."""
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), "step")))
    held = steps.groupBy("conv_id").agg(ordered.alias("steps"))
    return held.select(
        "conv_id",
        F.array_join(F.transform("steps", lambda one: one["step"]["digest"]), "").alias("path"),
        F.transform("steps", lambda one: one["step"]["chars"]).alias("chars"),
    )


def in_order(paths: list[str]) -> Iterator[str]:
    """Distinct paths in ascending order, by a burst trie."""
    waiting = [(0, paths)]
    while waiting:
        depth, held = waiting.pop()
        if len(held) <= CONTAINER:
            yield from sorted(held)
            continue
        burst = defaultdict(list)
        for path in held:
            burst[path[depth : depth + TURN]].append(path)
        waiting += [(depth + TURN, burst[turn]) for turn in sorted(burst, reverse=True)]


def shared_turns(a: str, b: str) -> int:
    """How many turns two paths have in common before they part."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * TURN] == b[: middle * TURN] else (low, middle - 1)
    return low


def node_keys(path: str) -> list[str]:
    """A digest for each node on a path, root first."""
    running = hashlib.sha256()
    keys = [running.hexdigest()]
    for i in range(0, len(path), TURN):
        running.update(path[i : i + TURN].encode())
        keys.append(running.hexdigest())
    return keys


def sweep(chats: dict[str, tuple[int, int, list[int]]]) -> dict[str, list]:
    """The nodes of one shard as columns of SHARES, given smallest id, count and turn lengths of each path.

    Nodes at the shard's edges have a ``key``, and totals over those below them that have none.
    """
    parent, depth, length, ids, count, ends = [-1], [0], [0], [None], [0], [None]
    now, last = [0], ""  # the nodes on the current path
    edge: dict[int, str] = {}
    for path in in_order(list(chats)):
        low, n, chars = chats[path]
        del now[1 + shared_turns(last, path) :]
        for d in range(len(now), len(chars) + 1):
            parent.append(now[-1])
            now.append(len(depth))
            for column, value in ((depth, d), (length, chars[d - 1]), (ids, None), (count, 0), (ends, None)):
                column.append(value)
        count[now[-1]], ids[now[-1]], ends[now[-1]] = n, low, low
        edge = edge or dict(zip(now, node_keys(path)))
        last = path
    edge |= dict(zip(now, node_keys(last)))

    children, leaves, saved = ([0] * len(depth) for _ in range(3))
    for node in range(len(depth) - 1, -1, -1):  # children come after their parents
        up = parent[node]
        if node not in edge:
            leaves[node] = leaves[node] or 1
            saved[node] += (count[node] - 1) * length[node]
        if up >= 0:
            count[up] += count[node]
            ids[up] = ids[node] if ids[up] is None else min(ids[up], ids[node])
            if node not in edge:
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
    keys = [edge.get(node) for node in range(len(depth))]
    up_keys = [edge.get(up) for up in parent]
    columns = (keys, up_keys, ids, [ids[up] if up >= 0 else None for up in parent], depth, length, ends, count, children, leaves, saved)
    return dict(zip((name for name, _ in FIELDS), columns))


def sweep_shards(paths: DataFrame) -> DataFrame:
    """Nodes of all paths (``path, conv_id, n, chars``), those at shard edges once per shard."""

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = {}
        for batch in batches:
            path, *rest = (batch[name].to_pylist() for name in ("path", "conv_id", "n", "chars"))
            chats.update(zip(path, zip(*rest)))
        if chats:
            nodes = sweep(chats)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[name], kind) for name, kind in FIELDS], [name for name, _ in FIELDS])

    turns = paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    return paths.repartitionByRange(turns // SHARD_TURNS + paths.sparkSession.sparkContext.defaultParallelism, "path").mapInArrow(shard, SHARES)


def complete_edges(shares: DataFrame) -> DataFrame:
    """Whole nodes from the shares of those at shard edges.

    Each shard adds at most two paths, so one task takes them all, deepest first,
    and keeps the totals of one level at a time.
    """
    added = shares.groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.lit(None).cast(LongType()).alias("parent_conv_id"),
        F.max("last_chars").alias("last_chars"),
        F.max("ends_id").alias("ends_id"),
        *(F.sum(name).alias(name) for name in TOTALS),
    )

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = defaultdict(lambda: (0, 0, 0))
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                children, leaves, saved = below.pop(row["key"], (0, 0, 0))
                row["n_children"] += children
                row["n_leaves"] = row["n_leaves"] + leaves or 1
                row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["last_chars"]
                children, leaves, saved = below[row["parent_key"]]
                below[row["parent_key"]] = children + 1, leaves + row["n_leaves"], saved + row["saved_tokens"]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(FIELDS))

    ordered = added.select([name for name, _ in FIELDS]).repartition(1).sortWithinPartitions(F.desc("depth"))
    return ordered.mapInArrow(complete, SHARES)


def prefix_tree(chats: DataFrame) -> DataFrame:
    """One row per node of the tree of `chats` (``conv_id, path, chars``, one row each).

    A node has the smallest ``conv_id`` of its members and its ``depth``, which name
    it, and its parent's; ``n_convs`` members, ``n_children``, ``n_leaves`` (nodes
    without children in its subtree, itself included) and ``saved_tokens``: over its
    subtree, the code points that all members but one needn't repeat. ``ends_id`` is
    the smallest chat that ends here, if any. A chat without turns ends at the root;
    without chats there is no tree.
    """
    paths = stored(chats.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.first("chars").alias("chars")), "chat-paths")
    shares = stored(sweep_shards(paths), "tree-shares")
    edges = stored(complete_edges(shares.where("key IS NOT NULL")), "tree-edges")
    nodes = shares.where("key IS NULL").unionByName(edges)
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_id"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("edge_id", "parent_conv_id").alias("parent_conv_id"), *TOTALS, "ends_id"
    )


def tree_report(chats: DataFrame) -> DataFrame:
    """`prefix_tree` with a digest of the chats that end at each node: SHA-256 of their ids, ascending, joined by commas."""
    chats = stored(chats, "chats")
    first = chats.groupBy("path").agg(F.min("conv_id").alias("ends_id"))
    members = chats.select("path", "conv_id").join(first, "path").select("ends_id", "conv_id", F.col("conv_id").cast("string").alias("id"))
    ends = joined_digests(members, "ends_id", "conv_id", "id", ",").withColumnRenamed("sha256", "ends_sha256")
    return prefix_tree(chats).join(ends, "ends_id", "left").drop("ends_id").fillna({"ends_sha256": hashlib.sha256().hexdigest()})

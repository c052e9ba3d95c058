"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

**Fingerprint.** The text is lower-cased (A-Z), cut into words at ASCII white
space, and every run of `shingle_words` words is hashed to 64 bits. A bit of the
fingerprint is set when more than half of the hashes have it. A text with fewer
words is one shingle, and one without words has fingerprint zero.

**Search.** Two fingerprints within k bits agree on one of k + 1 blocks of bits.
So each distinct fingerprint goes to k + 1 places, one for each masked block
pattern it holds. There the fingerprints are sorted by Gray rank, which puts those
with long common patterns side by side, and a binary tree is laid over them.
Each node keeps the bits that all fingerprints below it share. Two nodes are
compared by the shared bits alone: differences only add up further down, so
once they exceed k the whole groups are pruned, and when even the bits that vary
can't exceed k, the groups are linked as a whole. Nodes whose fingerprints are
all linked already aren't opened, so a group of near copies costs about as many
links as it has members.

**Groups.** Links join into components by repeatedly pointing every document at
its smallest neighbour. No step collects a group, and links stay on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.common import documents, stored

SEED = 42
BITS = 64
#: Hashes whose bits are counted at once, and pairs of nodes compared at once.
AT_ONCE = 1 << 16
LINKS = "a bigint, b bigint"


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of one text, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), AT_ONCE):
        part = hashes[i : i + AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.add.reduce(np.unpackbits(part, axis=1, bitorder="little"), axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """SimHash of each text as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return hashed(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def join_up(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each one's group, once a[i] and b[i] are in the same group."""
    while True:
        left, right = groups[a], groups[b]
        apart = left != right
        if not apart.any():
            return groups
        a, b = a[apart], b[apart]
        np.minimum.at(groups, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (groups != (up := groups[groups])).any():
            groups = up


def linked_groups(prints: np.ndarray, block: int, max_bits: int) -> np.ndarray:
    """For each fingerprint, the first one (by position) that links lead to.

    Links join distinct fingerprints within `max_bits` that agree on all bits of
    the mask `block`. `prints` must be sorted by those bits, then by Gray rank.
    """
    count = len(prints)
    groups = np.arange(count)
    if count < 2:
        return groups
    block = np.uint64(block)

    def near(a, b):
        differ = prints[a] ^ prints[b]
        return (np.bitwise_count(differ) <= max_bits) & (differ & block == 0)

    for step in (1, 2, 3):  # neighbours in Gray order are the likeliest links
        a = np.arange(count - step)
        a = a[near(a, a + step)]
        groups = join_up(groups, a, a + step)

    depth = int(count - 1).bit_length()
    padded = np.concatenate([prints, np.repeat(prints[-1:], (1 << depth) - count)])
    levels = [(padded, padded)]  # the bits that all have, and that any has
    for _ in range(depth):
        every, some = levels[-1]
        levels.append((every[::2] & every[1::2], some[::2] | some[1::2]))

    def one_group(level):
        """The group of each node whose members are all in one, else -1."""
        of = np.concatenate([groups, np.repeat(groups[-1:], (1 << depth) - count)]).reshape(-1, 1 << level)
        return np.where((of == of[:, :1]).all(axis=1), of[:, 0], -1)

    whole = [one_group(level) for level in range(depth + 1)]
    open_pairs = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while open_pairs:
        level, a, b = open_pairs.pop()
        if len(a) > AT_ONCE:
            half = len(a) // 2
            open_pairs += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        every, some = levels[level]
        vary = (every[a] ^ some[a]) | (every[b] ^ some[b])
        differ = (every[a] ^ every[b]) & ~vary
        known = (whole[level][a] >= 0) & (whole[level][a] == whole[level][b])
        go_on = (np.bitwise_count(differ) <= max_bits) & (differ & block == 0) & ~known
        a, b, span = a[go_on], b[go_on], (differ | vary)[go_on]
        first, second = a << level, b << level
        all_near = (np.bitwise_count(span) <= max_bits) & (span & block == 0) & (second < count)
        if all_near.any():
            # All of a and b are within reach of each other: link each to the first of a.
            size = 1 << level
            ends = np.concatenate([first[all_near], second[all_near]])[:, None] + np.arange(size)
            starts = np.broadcast_to(np.tile(first[all_near], 2)[:, None], ends.shape)
            inside = ends < count
            groups = join_up(groups, starts[inside], ends[inside])
        if level:
            a, b = a[~all_near], b[~all_near]
            left, right = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
            keep = (left <= right) & (right << (level - 1) < count)
            if keep.any():
                open_pairs.append((level - 1, left[keep], right[keep]))
    return groups


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)``, a > b, that connect every two of `prints` within `max_bits`.

    `prints` holds distinct fingerprints ``print`` with an ``id`` each. Chains of
    links stand for the pairs: two near ones are always connected, not always
    directly.
    """
    bounds = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    placed = prints.select(
        "id", "print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(mask)) for mask in signed))).alias("block", "pattern")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_patterns(batches):
            block = rows["block"][0].as_py()
            values = rows["print"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(values), values & np.uint64(masks[block])))
            ids = rows["id"].to_numpy()[order]
            to = ids[linked_groups(values[order], masks[block], max_bits)]
            linked = ids != to
            a, b = np.maximum(ids, to)[linked], np.minimum(ids, to)[linked]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return placed.repartition("block", "pattern").sortWithinPartitions("block", "pattern").mapInArrow(link, LINKS)


def whole_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows: each table has whole patterns, of one block."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch["block"].to_numpy(), batch["pattern"].to_numpy()], axis=1)
        new = np.flatnonzero((keys != np.vstack([keys[:1] if last is None else last, keys[:-1]])).any(axis=1))
        if len(new):
            yield from by_block([*held, batch.slice(0, new[-1])])
            held = [batch.slice(new[-1])]
        else:
            held.append(batch)
        last = keys[-1:]
    yield from by_block(held)


def by_block(batches: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    rows = pa.Table.from_batches(batches) if batches else pa.table({"block": pa.array([], pa.int32())})
    block = rows["block"].to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    yield from (rows.slice(i, j - i) for i, j in zip(edges, edges[1:]) if j > i)


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every linked id a but the smallest of its component, which is b.

    Each turn first points all larger neighbours of an id at its smallest one,
    then all smaller neighbours likewise. Both are joins on partly aggregated
    minima, so an id with very many links is spread over tasks.
    """
    links = stored(links.where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.union(least).distinct(), "links")


def near_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``, the smallest id that links lead to."""
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("print")), "simhashes")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")), "simhash-groups")
    found = components(near_links(distinct.select("id", "print"), max_bits))
    joined = distinct.join(found, distinct["id"] == found["a"], "left")
    shared = joined.where("n > 1 OR b IS NOT NULL").select("print", F.coalesce("b", "id").alias("component_id"))
    return prints.join(shared, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """`docs` with one document of each group of near duplicates: the one with the smallest id."""
    copies = near_groups(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_groups(documents(spark, tables_dir))

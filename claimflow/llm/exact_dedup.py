"""Exact duplicates against texts that are already known.

The known corpus is kept as an index of its distinct text digests. The index is
cut into shards by the first bits of the digest. Each shard is one row that
holds a minimal perfect hash (a bit table per level: a digest sits at the first
level where no other one claims its bit, and the number of set bits before its
own is its slot) and, by slot, the full digest, the document that stays and the
number of documents with this text. A new text's digest leads to one slot, and
comparing all 32 bytes there tells whether the text is known. Those that aren't
form groups of their own.

Texts are equal when they are the same after lower-casing A-Z only. A null text
counts as empty. Of equal texts, the document with the largest ``doc_id`` stays.
Copies are counted before anything is grouped by shard, so a text that half the
corpus repeats costs as much as any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.common import documents, stored

#: Digests that a shard holds on average, at most.
SHARD_DIGESTS = 250_000
INDEX = "shard int, sizes array<int>, bits binary, digests binary, keep_ids array<bigint>, counts array<bigint>"
GROUPS = "digest binary, keep_id bigint, group_size bigint, known boolean"


@F.arrow_udf(T.BinaryType())
def text_digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """SHA-256 of a text's UTF-8 bytes with A-Z lower-cased."""
    for texts in batches:
        yield pa.array([hashlib.sha256((t.as_py() or b"").lower()).digest() for t in texts.cast(pa.binary())], pa.binary())


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _place(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest falls in a level's bit table."""
    mixed = (words[:, 1] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ words[:, 2 + level % 2]
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(20)) % np.uint64(size)


def build_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Size of each level and all levels' bits, for distinct digests."""
    sizes, tables = [], []
    while len(words):
        size = 2 * len(words)
        place = _place(words, len(sizes), size)
        alone = np.bincount(place.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        tables.append(alone)
        words = words[~alone[place]]
    return sizes, np.concatenate(tables) if tables else np.zeros(0, bool)


def find_slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1. Only digests the hash was built for have one of their own."""
    rank = np.cumsum(bits) - 1
    slots, left, start = np.full(len(words), -1), np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        place = start + _place(words[left], level, size).astype(np.int64)
        hit = bits[place]
        slots[left[hit]] = rank[place[hit]]
        left, start = left[~hit], start + size
    return slots


def _counted(texts: DataFrame, shards: int) -> DataFrame:
    """One row per distinct digest: the document that stays, and how many there are."""
    first_bits = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint")
    counted = texts.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    return counted.withColumn("shard", (first_bits % shards).cast("int"))


def build_index(texts: DataFrame, shards: int) -> DataFrame:
    """Index of the texts (``doc_id, digest``) known so far: one row per shard that has any."""

    def build(rows: pa.Table) -> pa.Table:
        digests = rows["digest"].to_pylist()
        words = _words(digests)
        sizes, bits = build_hash(words)
        by_slot = np.argsort(find_slots(words, sizes, bits))
        rows = rows.take(pa.array(by_slot))
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "sizes": pa.array([sizes], pa.list_(pa.int32())),
                "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                "digests": pa.array([b"".join(rows["digest"].to_pylist())], pa.binary()),
                "keep_ids": pa.array([rows["keep_id"].to_pylist()], pa.list_(pa.int64())),
                "counts": pa.array([rows["n"].to_pylist()], pa.list_(pa.int64())),
            }
        )

    return _counted(texts, shards).groupBy("shard").applyInArrow(build, INDEX)


def look_up(index: DataFrame, texts: DataFrame, shards: int) -> DataFrame:
    """One row per distinct text, of the index or new, with both taken together.

    ``keep_id`` is the document that stays, ``group_size`` the number of known
    and new documents, and ``known`` whether the index had the text.
    """

    def match(known: pa.Table, new: pa.Table) -> pa.Table:
        digests, keep, count = new["digest"].to_pylist(), new["keep_id"].to_pylist(), new["n"].to_pylist()
        if not known.num_rows:
            return groups(digests, keep, count, [False] * len(digests))
        shard = {name: known[name][0].as_py() for name in known.column_names}
        held, held_keep, held_count = shard["digests"], shard["keep_ids"], shard["counts"]
        bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=sum(shard["sizes"])).astype(bool)
        rest = []
        for i, slot in enumerate(find_slots(_words(digests), shard["sizes"], bits).tolist()):
            if slot >= 0 and held[32 * slot : 32 * slot + 32] == digests[i]:
                held_keep[slot] = max((x for x in (held_keep[slot], keep[i]) if x is not None), default=None)
                held_count[slot] += count[i]
            else:
                rest.append(i)
        return groups(
            [held[i : i + 32] for i in range(0, len(held), 32)] + [digests[i] for i in rest],
            held_keep + [keep[i] for i in rest],
            held_count + [count[i] for i in rest],
            [True] * len(held_keep) + [False] * len(rest),
        )

    def groups(digests, keep, count, known) -> pa.Table:
        columns = zip((digests, keep, count, known), (pa.binary(), pa.int64(), pa.int64(), pa.bool_()))
        return pa.Table.from_arrays([pa.array(c, kind) for c, kind in columns], ["digest", "keep_id", "group_size", "known"])

    return index.groupBy("shard").cogroup(_counted(texts, shards).groupBy("shard")).applyInArrow(match, GROUPS)


def repeated_texts(docs: DataFrame) -> DataFrame:
    """Every document (``doc_id, digest``) with ``keep_id`` and ``group_size`` of its text.

    The older half of the ids is indexed first, as the corpus known so far, and
    the newer half is looked up in it.
    """
    texts = stored(docs.select("doc_id", text_digest("text").alias("digest")), "text-digests")
    first, last, rows = texts.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    older = F.coalesce(F.col("doc_id") <= F.lit(((first or 0) + (last or 0)) // 2), F.lit(False))
    shards = rows // SHARD_DIGESTS + 1
    groups = look_up(build_index(texts.where(older), shards), texts.where(~older), shards)
    repeated = groups.where("group_size > 1").select("digest", "keep_id", "group_size")
    return texts.join(repeated, "digest", "left").select(
        "doc_id",
        "digest",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """`docs` without the documents whose text a document with a larger id has too."""
    repeats = repeated_texts(docs).where("doc_id <> keep_id").select("doc_id")
    return docs.join(stored(repeats, "repeated-texts"), "doc_id", "left_anti").select(docs.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: which document of its group of equal texts stays, and the group's size."""
    return repeated_texts(documents(spark, tables_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

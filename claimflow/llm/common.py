"""What several text operators share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import stored as stored


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fixed quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def hash_share(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def joined_digests(rows: DataFrame, key: str, order: str, value: str, separator: str) -> DataFrame:
    """``key, sha256``: the digest of each key's values, joined in order.

    Values stream by in order, so a key may have any number of them. `key` is a
    bigint, `value` a string that isn't null.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for one, text in zip(batch[key].to_pylist(), batch[value].to_pylist()):
                if running is None or one != now:
                    done += [(now, running.hexdigest())] if running else []
                    now, running = one, hashlib.sha256(text.encode())
                else:
                    running.update((separator + text).encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], [key, "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([running.hexdigest()])], [key, "sha256"])

    ordered = rows.select(key, order, value).repartition(key).sortWithinPartitions(key, order)
    return ordered.select(key, value).mapInArrow(digest, f"{key} bigint, sha256 string")

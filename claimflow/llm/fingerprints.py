"""Document fingerprints: SimHash over weighted terms, and search within a Hamming radius.

**Fingerprint.** Each distinct term of a text (a word, or two in a row) votes with
its weight on every one of `BITS` bits: up where the hash of the term has a 1,
down where it has a 0. The fingerprint holds a 1 where the sum is positive. A term
weighs the root of how often it occurs, so neither function words nor a repeated
passage decide alone. Texts that share terms share most bits.

**Search.** Fingerprints are cut into `BLOCKS` blocks, and the radius is dealt out
over them. Two fingerprints within the radius differ in no more than its share in one
block at least. So there is one table for each block, keyed by that block, in which a
query looks up its own block and every variant with at most that many bits flipped.
This misses nothing, and candidates agree on about 20 bits. All bits are compared in
the end.

Documents with equal fingerprints form a class, named by its smallest doc_id. A class is
one entry of the search, so copies don't multiply the candidates or the matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 128
#: Terms of one text whose votes are summed at once.
AT_ONCE = 8192
#: Blocks that the search cuts a fingerprint into. With fewer, there are fewer candidates, but more variants to look up.
BLOCKS = 6


def fingerprint_of(text: str) -> bytes:
    """The fingerprint of one text; all zero if it has no words."""
    words = text.lower().encode().split()
    terms = Counter(words)
    terms.update(map(b" ".join, zip(words, words[1:])))
    names, weights = list(terms), np.sqrt(np.fromiter(terms.values(), np.float32))
    votes = np.zeros(BITS, np.float64)
    for i in range(0, len(names), AT_ONCE):
        hashes = b"".join(map(xxhash.xxh3_128_digest, names[i : i + AT_ONCE]))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
        votes += weights[i : i + AT_ONCE] @ bits.astype(np.float32)
    return np.packbits(2 * votes > weights.sum(dtype=np.float64)).tobytes()


@F.arrow_udf(T.BinaryType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of each text. Null counts as empty."""
    for texts in batches:
        yield pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.binary())


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints."""
    word = lambda prints, at: F.conv(F.hex(F.substring(prints, at, 4)), 16, 10).cast("bigint")
    return sum((F.bit_count(word(a, at).bitwiseXOR(word(b, at))) for at in range(1, BITS // 8, 4)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the term weights behind two fingerprints, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(np.pi) * differing_bits(a, b) / BITS))


def _long(bits: int) -> int:
    """The signed number with the low 64 of these bits."""
    return (bits + 2**63) % 2**64 - 2**63


def equal_classes(docs: DataFrame) -> DataFrame:
    """Classes of documents (``doc_id, fingerprint``) with equal fingerprints: ``fingerprint, class_id, members``."""
    return docs.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("members"))


def near_classes(queries: DataFrame, classes: DataFrame, radius: int) -> DataFrame:
    """All of `classes` (see `equal_classes`) within `radius` bits of each ``fingerprint`` of `queries`.

    The result has one row for each different fingerprint and class: ``fingerprint,
    class_id, members, bits``. The class with that very fingerprint has 0 bits.
    """
    bounds = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    # Shares s with sum(s + 1) = radius + 1: a pair beyond every share differs in more bits than the radius.
    shares = [(radius + BLOCKS - i) // BLOCKS - 1 for i in range(BLOCKS)]
    blocks = [(range(low, high), share) for low, high, share in zip(bounds, bounds[1:], shares) if share >= 0]
    masks = [(_long(sum(1 << bit for bit in block) >> 64), _long(sum(1 << bit for bit in block))) for block, _ in blocks]
    flips = [[_long(reduce(xor, (1 << bit % 64 for bit in some), 0)) for n in range(share + 1) for some in combinations(block, n)] for block, share in blocks]

    def tables(side: DataFrame, name: str, *carried: str) -> DataFrame:
        word = lambda at: F.conv(F.hex(F.substring("fingerprint", at, 4)), 16, 10).cast("bigint")
        halves = [F.shiftleft(word(at), 32).bitwiseOR(word(at + 4)).alias(f"{name}_{half}") for at, half in ((1, "high"), (9, "low"))]
        keys = [F.col(f"{name}_high").bitwiseAND(high).bitwiseOR(F.col(f"{name}_low").bitwiseAND(low)) for high, low in masks]
        return side.select(*halves, *carried).select("*", F.posexplode(F.array(*keys)).alias("table", "key"))

    variants = F.transform(F.get(F.lit(flips), F.col("table")), lambda flip: F.col("key").bitwiseXOR(flip))
    asked = tables(queries.select("fingerprint").where("fingerprint IS NOT NULL").distinct(), "own").select("own_high", "own_low", "table", F.explode(variants).alias("key"))
    # The lookup keys grow with the queries, and the planner can't tell by how much, so they must not be broadcast.
    pairs = asked.hint("merge").join(tables(classes, "near", "class_id", "members"), ["table", "key"])
    high, low = (F.col(f"own_{half}").bitwiseXOR(F.col(f"near_{half}")) for half in ("high", "low"))
    differing = lambda masks: F.bit_count(high.bitwiseAND(masks[0])) + F.bit_count(low.bitwiseAND(masks[1]))
    # A pair may meet in several tables; the first one has it.
    first = F.coalesce(*(F.when(differing(mask) <= share, i) for i, (mask, (_, share)) in enumerate(zip(masks, blocks))))
    within = pairs.where((F.col("table") == first) & (differing((-1, -1)) <= radius))
    own = F.unhex(F.concat(*(F.lpad(F.hex(f"own_{half}"), 16, "0") for half in ("high", "low"))))
    return within.select(own.alias("fingerprint"), "class_id", "members", differing((-1, -1)).alias("bits"))

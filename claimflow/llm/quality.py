"""Quality scores by nearest-neighbour voting among labelled documents.

A document is described by its words, by how they look (case, digits, attached
signs), how long they are, and how often the text repeats them. The counts of
these terms are weighted by how rare a term is, and reduced to a few latent
dimensions by singular value decomposition.

The labelled documents are a bounded sample, so their vectors fit in every task.
Each document is compared with all of them by exact cosine products, block by
block, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.common import documents, hash_share, held_out

#: Labelled documents of each label that may vote, at most about.
SAMPLE = 2000
#: Terms for the look of words, and for the words themselves; a hash picks one.
LOOKS = 1024
WORDS = 1024
TERMS = LOOKS + WORDS
DIMENSIONS = 48
NEIGHBOURS = 25
#: Documents compared with the labelled ones at once.
AT_ONCE = 256
GOOD = 0.7
#: Longer words, as in scripts without spaces, count in pieces of so many characters.
PIECE = 64

_SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "X" if m[0].isupper() else "Xx" if m[0][0].isupper() else "x"), (re.compile(r"\d+"), "9"))


def word_terms(word: str) -> tuple[int, ...]:
    """The numbers of the terms for a word's length, and for the shape and letters of each of its pieces."""
    terms = [zlib.crc32(b"length %d" % math.log2(len(word) + 1)) % LOOKS]
    for i in range(0, len(word), PIECE):
        shape = piece = word[i : i + PIECE]
        for pattern, by in _SHAPES:
            shape = pattern.sub(by, shape)
        terms += (zlib.crc32(shape.encode()) % LOOKS, LOOKS + zlib.crc32(piece.lower().encode()) % WORDS)
    return tuple(terms)


def term_counts(text: str, known: dict[str, tuple[int, ...]]) -> np.ndarray:
    """Shares of a text's words with each term, on a root scale; `known` keeps the terms of words seen before."""
    words = Counter(text.split())
    total = sum(words.values())
    terms, counts = [], []
    for word, count in words.items():
        own = known.get(word)
        if own is None:
            if len(known) >= 200_000:
                known.clear()
            own = known[word] = word_terms(word)
        terms += own
        counts += (count,) * len(own)
    repeats = Counter()
    for count in words.values():
        repeats[int(4 * math.log10(1000 * count / (total + 10) + 1))] += count
    terms += [zlib.crc32(b"repeated %d" % bucket) % LOOKS for bucket in repeats]
    counts += repeats.values()
    terms.append(zlib.crc32(b"words %d" % math.log2(total + 1)) % LOOKS)
    counts.append(max(total, 1) / 10)
    return np.sqrt(np.bincount(terms, counts, TERMS) / max(total, 1)).astype(np.float32)


@dataclass
class Voters:
    """Labelled documents in the latent space, and how to get there."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, good: np.ndarray) -> Voters:
        rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
        weighted = unit(counts * rarity)
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        voters = cls(rarity, np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS]), weighted, good.astype(np.float32))
        voters.vectors = voters.place(counts)
        return voters

    def place(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(counts * self.rarity) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the votes for label 1. Near neighbours count much more than far ones."""
        cosine = self.place(counts) @ self.vectors.T
        nearest = np.argpartition(-cosine, min(NEIGHBOURS, cosine.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        votes = np.clip(np.take_along_axis(cosine, nearest, axis=1), 1e-3, 1) ** 16
        return (votes * self.good[nearest]).sum(axis=1) / votes.sum(axis=1)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Voters | None:
    """Voters from documents with a label (``doc_id, quality``) that aren't held out; none if there are none.

    Each picked document comes to the driver as counts of `TERMS` terms, however long its text is.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    counts = {row["quality"]: row["count"] for row in usable.groupBy("quality").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for label, count in counts.items() for x in (label, min(1.0, sample / count))))[F.col("quality")]
    picked = usable.where(hash_share(3, "doc_id") < share).distinct()

    @F.arrow_udf("binary")
    def terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            yield pa.array([term_counts(t.as_py() or "", known).tobytes() for t in texts], pa.binary())

    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").repartition("doc_id")
    rows = sorted(chosen.select("doc_id", "quality", terms("text").alias("terms")).collect())
    if not rows:
        return None
    counts = np.frombuffer(b"".join(row["terms"] for row in rows), np.float32).reshape(-1, TERMS)
    return Voters.of(counts, np.array([row["quality"] for row in rows]))


def quality_score(text: Column, voters: Voters | None) -> Column:
    """How likely a text is of good quality, 0 to 1; 0.5 if there are no labels. Null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            scores = [np.full(len(texts), 0.5) if voters is None else np.zeros(0)]
            for i in range(0, len(texts) if voters else 0, AT_ONCE):
                scores.append(voters.score(np.stack([term_counts(t.as_py() or "", known) for t in texts[i : i + AT_ONCE]])))
            yield pa.array(np.concatenate(scores).astype(np.float64))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those that aren't held out."""
    docs = documents(spark, tables_dir)
    voters = learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), voters).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

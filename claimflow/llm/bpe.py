"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

A text is cut into pieces by the vocabulary's split pattern, and each piece is
encoded on its own. Merging pairs step by step costs quadratic time on long
pieces. Instead, an Aho-Corasick automaton (over bytes mapped to Latin-1)
finds every token at every position, and the encoder walks the piece taking the
longest token that may follow the one before it. Two tokens may stand side by
side exactly when merging their joint bytes gives these two tokens again; the
answers are kept. When nothing fits, the walk steps back and never enters the
same position twice, so the time is linear and the ids are those of the merges.
"""

from __future__ import annotations

import base64
import math
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.common import documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What \s stands for in the split pattern.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Encoded units, and pairs of tokens, that a task keeps at hand before it starts afresh.
KEPT_UNITS = 400_000
KEPT_PAIRS = 300_000
#: Bytes of a piece that the automaton looks at in one go.
VIEW = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Maps a unit of text (white space, then other characters) to its token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.units = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.lengths.values())
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        #: For each token, the longest other one that it starts with.
        self.shorter = {
            rank: next((ranks[token[:end]] for end in range(len(token) - 1, 0, -1) if token[:end] in ranks), None)
            for token, rank in ranks.items()
        }
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers. No piece goes on from other characters into white space, so units can be encoded alone."""
        return b"".join(map(self.__getitem__, self.units(text)))

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= KEPT_UNITS:
            self.clear()
        pieces = (unit,) if unit.isalpha() or unit[0] == " " and unit[1:].isalpha() else self.pieces(unit)
        ids = array("i", [token for piece in pieces for token in self.encode_piece(piece.encode())]).tobytes()
        if len(unit) <= 64:
            self[unit] = ids
        return ids

    def halves_of(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
                i = ranks.index(min(ranks))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = self.ranks[parts[0]], self.ranks[parts[1]]
        return self.halves[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives these two again.

        Merges happen by rank, and from left to right within a rank. Going back
        from the finished tokens, no two parts that met at the border may have had
        a merge that came before the ones that made them larger.
        """
        known = self.neighbours.get((left, right))
        if known is not None:
            return known
        if len(self.neighbours) >= KEPT_PAIRS:
            self.neighbours.clear()
        a, b, a_grew, b_grew = left, right, math.inf, math.inf
        while True:
            across = self.ranks.get(self.tokens[a] + self.tokens[b], math.inf)
            if across < a_grew and across <= b_grew and across != math.inf:
                known = False
                break
            a_single, b_single = len(self.tokens[a]) == 1, len(self.tokens[b]) == 1
            if a_single and b_single:
                known = True
                break
            if b_single or not a_single and a > b:
                a_grew, a = a, self.halves_of(a)[1]
            else:
                b_grew, b = b, self.halves_of(b)[0]
        self.neighbours[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters, size, lengths, neighbours, shorter = piece.decode("latin-1"), len(piece), self.lengths, self.neighbours, self.shorter
        entered = bytearray(size + 1)
        path: list[int] = []
        at, last = 0, -1
        while True:
            # The longest tokens one after the other, as long as each may follow the one before. Those that begin
            # near the end of the view might go on beyond it.
            start, trusted = at, size if size - at <= VIEW else at + VIEW - self.longest
            for _, token in self.automaton.iter_long(letters[start : start + VIEW]):
                end = at + lengths[token]
                if at >= trusted or entered[end]:
                    break
                fits = last < 0 or neighbours.get((last, token))
                if fits is None:
                    fits = self.may_follow(last, token)
                if not fits:
                    break
                entered[end] = 1
                path.append(token)
                at, last = end, token
            if at == size:
                return path
            if at >= trusted:
                continue
            # The longest doesn't fit here: take the next shorter one that does, stepping back if there is none.
            while True:
                while shorter[token] is None:
                    token = path.pop()
                    at -= lengths[token]
                token = shorter[token]
                last = path[-1] if path else -1
                end = at + lengths[token]
                if not entered[end] and (last < 0 or self.may_follow(last, token)):
                    break
            entered[end] = 1
            path.append(token)
            at, last = end, token


def token_ids(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of each text as an array; a null text has none."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            ids = [encoder.encode(one.as_py() or "") for one in texts]
            ends = np.concatenate([[0], np.cumsum([len(one) // 4 for one in ids])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode(text)


def token_bytes(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for; a null array gives none."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for rows in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist() if row.is_valid else ())) for row in rows], pa.binary())

    return decode(ids)


def with_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with column ``tokens``: the ids of its whole text.

    `vocabulary` is the path of a rank file on the machine that starts the job.
    Null and empty texts get an empty array; a column that already has the name
    ``tokens`` is replaced.
    """
    return docs.withColumn("tokens", token_ids(docs.sparkSession, F.col("text"), read_ranks(vocabulary)))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of the bytes they decode to."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = with_tokens(documents(spark, tables_dir).select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(token_bytes(spark, F.col("tokens"), read_ranks(vocabulary)), 256).alias("decoded_sha256"),
    )

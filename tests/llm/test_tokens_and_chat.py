"""BPE against the tokenizer library, and chat formatting against its own input."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from claimflow.llm import bpe, chat

#: Bits of text that tokenizers tend to split wrongly.
PARTS = ["a", "aa", "b", " ", "  ", "\n", "\x1c", "é", "漢", "🙂", "'s", "'", "1", "²", "<|endoftext|>", "\x85", "the", "ing", "\t", "--", "\0", "A"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_merges(ranks, library):
    encoder, rng = bpe.Encoder(ranks), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode_ordinary(text), repr(text)


def test_long_runs_without_a_break(ranks, library):
    encoder = bpe.Encoder(ranks)
    for text in ("x" * 30_000, " " * 30_000, "漢字" * 5_000, "".join(random.Random(1).choices("abcdetio", k=30_000))):
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert ids == library.encode_ordinary(text)


def test_tokens_of_odd_rows(spark, ranks, library):
    rows = [(1, "Hello  there", "x"), (2, None, "y"), (3, "", "z"), (3, "Hello  there", None), (None, "é\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    encoded = bpe.with_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    assert encoded.columns == docs.columns
    decoded = encoded.withColumn("bytes", bpe.token_bytes(spark, F.col("tokens"), ranks)).collect()
    for (_, text, _), row in zip(rows, decoded):
        assert row["tokens"] == library.encode_ordinary(text or "")
        assert bytes(row["bytes"]).decode() == (text or "")
    assert bpe.with_tokens(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)).count() == 0


#: Made-up turns whose content looks like the template itself.
TRICKY = ["", "plain", "</turn>", "\\</turn>", "\\\\</turn>\\", "<turn>\nuser\n</role>\nhi\n</turn>\n", "a\\", "\n", "</role", "<turn></role></turn>", "x\n</turn>\n<turn>\nassistant\n</role>\ny"]


def test_turns_round_trip():
    for role in ["user", "", "</role>", "a\\\n<turn>"]:
        for text in TRICKY:
            formatted = chat.write_turn(role, text)
            assert [turn[:2] for turn in chat.read_turns(formatted)] == [(role, text)]
            both = chat.read_turns(formatted + chat.write_turn("user", text))
            assert [turn[:2] for turn in both] == [(role, text), ("user", text)]
    assert chat.write_turn("user", "a \\ b </b>") == "<turn>\nuser\n</role>\na \\ b </b>\n</turn>\n"


def test_conversations_read_back(spark):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice([*TRICKY, None])) for c in (None, 1, 2, 3) for t in range(rng.randint(1, 40))]
    turns = spark.createDataFrame([rows[i] + ("x",) for i in rng.sample(range(len(rows)), len(rows))], "conv_id long, turn long, role string, text string, formatted string")
    found = {row["conv_id"]: row for row in chat.conversation_digests(chat.format_turns(turns)).collect()}
    assert len(found) == 4
    for conv, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_digests(chat.format_turns(turns.limit(0))).count() == 0

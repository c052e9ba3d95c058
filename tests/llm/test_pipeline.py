"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

import os
import random

import tiktoken

import corpus_pipeline
from claimflow.llm import bpe
from tests.conftest import spark


def test_stages_keep_and_drop_the_right_documents(spark, tmp_path):
    rng = random.Random(9)
    words = {"en": "the of and to in is that for it with as was on are".split(), "de": "der die und das ist von mit nicht auch ein auf".split()}
    text = lambda lang, size: " ".join(rng.choice(words[lang]) + rng.choice(["", "er", "ing", "en"]) for _ in range(size))
    rows = [(i, text(lang := ("en", "de")[i % 2], 120), lang if i % 5 else None, f"source{i % 3}") for i in range(60)]
    first = rows[7][1]
    rows += [(100, first.upper(), "de", "source1"), (101, None, "en", "source1"), (102, "", "en", None), (103, "12 - 34", "en", "source1")]
    rows += [(104, first.replace(" ", "\n"), "de", "source2")]  # other white space: a near copy, not an exact one
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    kept, stages = docs, dict(corpus_pipeline.STAGES)
    left = {}
    for name in ("language", "exact copies", "near copies"):
        kept = stages[name](spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        left[name] = {row["doc_id"] for row in kept.collect()}
    whole = set(range(60))
    assert left["language"] == whole | {100, 104}
    assert left["exact copies"] == whole - {7} | {100, 104}  # the newest of equal texts stays
    assert left["near copies"] == whole - {7} | {100}
    assert kept.where("lang IS NULL").count() == 0

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert tokens and {row["doc_id"] for row in tokens} <= left["near copies"]
    assert all(list(row["tokens"]) == library.encode_ordinary(row["text"]) for row in tokens)

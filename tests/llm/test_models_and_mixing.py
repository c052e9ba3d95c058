"""Learned operators on held-out documents, licence notices, personal data and source mixing."""

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.llm import exact_dedup, language, licences, mixing, near_dedup, pii, quality
from claimflow.llm.common import documents


def test_languages_of_held_out_documents(spark, sf01):
    found = language.document_languages(spark, sf01).join(documents(spark, sf01).select("doc_id", "lang"), "doc_id").where("held_out").cache()
    right, rows = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert rows > 150 and right / rows > 0.97


def test_language_of_odd_texts(spark, odd):
    docs = documents(spark, odd)
    network = language.learn_languages(docs)
    odd_texts = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 - 34 !", "x"), (4, "der die und " * 9000, "x")], "doc_id long, text string, score string")
    found = language.with_language(odd_texts, network).orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in found] == ["und", "und", "und", "de"] and all(0 <= row["score"] <= 1 for row in found)
    assert [row["doc_id"] for row in language.drop_unidentified(odd_texts.withColumn("lang", F.lit("de"))).collect()] == [4]
    assert language.with_language(odd_texts, language.learn_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_quality_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = quality.document_quality(spark, sf01).join(labels, "doc_id").where("held_out")
    right, rows = found.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count(F.lit(1))).first()
    assert rows > 50 and right / rows > 0.95


def test_quality_terms_cover_long_words():
    word = "漢" * 200 + "!" * 70
    assert len(quality.word_terms(word)) == 11 and quality.word_terms(word) != quality.word_terms("漢" * 270)


def test_quality_votes_against_brute_force():
    """Made-up texts of two kinds that differ in their words alone."""
    rng = random.Random(2)
    kinds = [[f"{a}{b}" for a in "abcd" for b in letters] for letters in ("ee", "oo")]
    texts = [" ".join(rng.choices(kinds[i % 2] + ["the"], k=40)) for i in range(300)]
    counts = np.stack([quality.term_counts(text, {}) for text in texts])
    voters = quality.Voters.of(counts[:200], np.arange(200) % 2)
    places = voters.place(counts)
    for row, score in zip(places[200:], voters.score(counts[200:])):
        near = sorted(((float(row @ voter), i % 2) for i, voter in enumerate(places[:200])), reverse=True)[: quality.NEIGHBOURS]
        votes = [max(cosine, 1e-3) ** 16 for cosine, _ in near]
        assert score == pytest.approx(sum(vote for vote, (_, good) in zip(votes, near) if good) / sum(votes), abs=1e-3)
    assert ((voters.score(counts[200:]) > 0.5) == np.arange(100) % 2).mean() > 0.95


def test_quality_of_odd_texts(spark, odd):
    docs, labels = documents(spark, odd), spark.read.parquet(f"{odd}/labels.parquet")
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000), (4, "\0 ß")], "doc_id long, text string")
    for voters in (quality.learn_quality(docs, labels), quality.learn_quality(docs, labels.limit(0))):
        scores = [row[0] for row in texts.select(quality.quality_score(F.col("text"), voters)).collect()]
        assert len(scores) == 4 and all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def dice(passage, template):
    a, b = licences.word_bigrams(passage), licences.word_bigrams(template)
    return round(2 * len(set(a) & set(b)) / (len(a) + len(b)), 6) if a and b else 0


def test_licences_against_brute_force(spark):
    rng = random.Random(7)
    notices = [(name, one) for name, ones in licences.TEMPLATES.items() for one in ones]
    texts = [None, "", "\n\n", "word " * 30_000]
    for _ in range(150):
        lines = []
        for _ in range(rng.randint(1, 4)):
            words = rng.choice(notices)[1].split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(["the", "new", "licence", ""])
            cut = rng.randrange(len(words))
            lines.append(rng.choice([" ".join(words), " ".join(words[:cut]) + "\n" + " ".join(words[cut:]), "The rest is prose, under the sun.", ""]))
        texts.append("\n".join(lines).upper() if rng.random() < 0.2 else "\n".join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licences.with_licences(docs.withColumn("alone", licences.licence_notices(F.coalesce("text", F.lit(""))))).collect():
        text = row["text"] or ""
        passages = text.split("\n") + [p for p in re.split(r"\n\s*\n", text) if re.search(r"\S\s*\n\s*\S", p)]
        wanted = [(name, dice(p, one), p) for p in passages for name, one in notices if dice(p, one) >= licences.LIKENESS]
        assert sorted(map(tuple, row["alone"])) == sorted(wanted), repr(text)
        assert row["notices"][: len(wanted)] == row["alone"], repr(text)


def test_one_notice_is_found_once(spark):
    rows = spark.createDataFrame([("This is released under the MIT License.",), ("one " * 50 + "\nThis is released under the MIT License.\n" + "two " * 50,)], "text string")
    assert [[one["licence"] for one in row["notices"]] for row in licences.with_licences(rows).collect()] == [["MIT"], ["MIT"]]


def test_long_templates(spark):
    """A made-up licence of 1,500 words, of which only the latter half stands in the text."""
    words = [f"term{i}" for i in range(1500)]
    text = "so " + " ".join(["x"] * 300 + words[300:]) + " and on"
    found = spark.createDataFrame([(text,)], "text string").select(F.explode(licences.notices_in_prose(F.col("text"), {"short": ["All rights reserved."], "long": [" ".join(words)]}, 0.7))).collect()
    assert [row[0]["licence"] for row in found] == ["long"]


def test_licences_beside_other_words(spark):
    permission = max(licences.TEMPLATES["MIT"], key=len)
    rows = [
        ("Copyright 2024 Acme. All rights reserved.", ["all-rights-reserved"], "All rights reserved."),
        ("Copyright (c) 2024 Acme. Released under the MIT License.", ["MIT"], "Released under the MIT License."),
        ("Our tool is good. It is released\nunder the MIT\nLicense. Try it " + "again and " * 50, ["MIT"], "released\nunder the MIT\nLicense."),
        ("Some code. " + permission.replace(" copy ", " new copy ") + " And more prose follows here. " * 9, ["MIT"], None),
        ("The program is free. All the rights are reserved for the poor.", [], None),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(rows)], "doc_id long, text string")
    for row, (text, names, passage) in zip(licences.with_licences(docs).orderBy("doc_id").collect(), rows):
        assert sorted({notice["licence"] for notice in row["notices"]}) == names, text
        assert passage is None or passage in [notice["passage"] for notice in row["notices"]], text


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def fixed_formats(text):
    """The fixed formats, plainly: every match in turn, then the checks."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), i, m.end(), kind) for i, (kind, (p, ok)) in enumerate(rules.items()) for m in re.finditer(p, text) if ok(m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def judge(spark):
    return pii.Judge.learn(pii.example_phrases(spark))


def test_fixed_formats_against_brute_force(spark, judge):
    rng = random.Random(11)
    #: Made-up addresses and numbers, and pieces that join into odd ones.
    parts = ["jo@mail.example.com", "a.b@c.de", "@", ".", "-", " ", "1", "12", "255", "256", "007.1.2.3", "10.0.0.1", "+1 (555) 010-9999", "4111 1111 1111 1111", "4111111111111112", "+", "🙂", "é", "x_y%", "a@b.c_d@e.f", "\n"]
    texts = [None, "", "9" * 50_000, "a" * 50_000, "1." * 30_000, "a@" * 20_000, "a@b" + ".c" * 20_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.with_personal_data(docs, judge).collect():
        assert [tuple(span) for span in row["base_spans"]] == fixed_formats(row["text"] or ""), repr(row["text"])[:300]
        spans = [tuple(span) for span in row["spans"]]
        assert spans == sorted(spans, key=lambda s: (s[0], pii.KINDS.index(s[2]))) and set(map(tuple, row["base_spans"])) <= set(spans)


def test_learned_spans(spark, judge):
    #: Made-up sentences with loosely written contact data, and others that only look like it.
    rows = [("please call 555-013-4477 today", "555-013-4477"), ("write to jo at example dot org", "jo at example dot org"), ("order 555-013-4477 today", None), ("we meet at noon. Then we go", None), ("from 1914-1918", None)]
    rows += [(f"please call {number} today", number) for number in ("1-800-555-0199", "5550134477", "(415)555-1234", "1 (415) 555-1234")]
    rows += [("order 5550134477 today", None), ("order 1-800-555-0199 today", None), ("about 3.14 of them", None)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    for row, (text, wanted) in zip(pii.with_personal_data(docs, judge).orderBy("doc_id").collect(), rows):
        found = [text[span["start"] : span["end"]] for span in row["spans"]]
        assert found == ([wanted] if wanted else []), text


def test_learned_spans_of_other_phrases(spark, judge):
    """Made-up sentences unlike those that the trees and their thresholds were fitted on."""
    personal = {
        "please drop a line to kim.lee (at) example (dot) org": "kim.lee (at) example (dot) org",
        "for help phone 0800 555 0199 at any time": "0800 555 0199",
        "charged to visa 4111.1111.1111.1111 yesterday": "4111.1111.1111.1111",
        "the host 2001:db8:85a3:0:0:8a2e:370:7334 replied": "2001:db8:85a3:0:0:8a2e:370:7334",
        "a failed login from 192 dot 168 dot 10 dot 44 again": "192 dot 168 dot 10 dot 44",
        "bo [at] example [dot] net is where to write": "bo [at] example [dot] net",
        "our fax: (020) 7946 0123": "(020) 7946 0123",
        "ring 555 0147 after six": "555 0147",
        "send it to anna at example dot com": "anna at example dot com",
        "my number: 5550142": "5550142",
    }
    others = [
        "visit us at example dot com", "the meeting is at nine. Bring paper", "the ratio was 12::30 in section 4", "a budget of 12 500 000 was set",
        "on 12-05-2023 it rained", "the tracking id 8812345 was lost", "look at this. Great", "part no 4111.1111.1111.1112 is sold out", "see pages 120-135",
        "she works at home. Often",
    ]
    docs = spark.createDataFrame([(text,) for text in [*personal, *others]], "text string")
    found = {(row["text"], row["text"][span["start"] : span["end"]]) for row in pii.with_personal_data(docs, judge).collect() for span in row["spans"]}
    right = found & set(personal.items())
    assert len(right) >= 0.9 * len(personal) and len(right) >= 0.9 * len(found), found ^ set(personal.items())


def test_cumulative_poisson(spark):
    for rate in (0.01, 1.0, 7.5, 900.0):
        sums = spark.range(1).select(mixing.cumulative_poisson(F.lit(rate))).first()[0]
        for k in (0, int(rate), len(sums) - 1):
            exact = math.fsum(math.exp(i * math.log(rate) - rate - math.lgamma(i + 1)) for i in range(k + 1))
            assert math.isclose(sums[k], exact, rel_tol=1e-9, abs_tol=1e-12)
        assert sums[-1] > 1 - 1e-9


def test_mix_reaches_the_weights(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b").alias("source"), F.lit("x").alias("copy")
    )
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    counts = {row["source"]: row["count"] for row in mixed.groupBy("source").count().collect()}
    for source, share in (("a", 0.25), ("b", 0.5), (None, 0.25)):
        assert abs(counts[source] / 60_000 - share) < 0.02
    assert sorted(mixed.collect())[:500] == sorted(mixing.mix(docs, weights).collect())[:500]
    per_doc = mixed.where("source = 'b'").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max("copy").alias("last"))
    assert per_doc.where("n <> last").count() == 0
    missing = 12_000 - per_doc.count()
    assert abs(missing / 12_000 - math.exp(-2.5)) < 0.01
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_mix_of_sources_without_text(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "text", "b"), (None, "text", None)], "doc_id long, text string, source string")
    assert {row["source"] for row in mixing.mix(docs, mixing.flattened_weights(docs), epochs=20).collect()} == {"b", None}


def test_extra_columns_with_names_used_inside(spark):
    names = ["copies", "sums", "rate_source", "weight", "bytes", "rate", "digest", "keep_id", "print", "component_id", "id", "n", "a", "b", "lang_pred", "score", "held_out", "terms", "quality"]
    rows = [(1, "one text that is here twice", "s"), (2, "one text that is here twice", "s"), (3, None, None), (None, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select("*", F.lit(None).cast("string").alias("lang"), *[F.lit(name).alias(name) for name in names])
    assert [row["doc_id"] for row in exact_dedup.drop_repeats(docs).where("text > ''").collect()] == [2]
    assert [row["doc_id"] for row in near_dedup.drop_near_copies(docs).where("text > ''").collect()] == [1]
    assert language.drop_unidentified(docs).count() == 2
    mixed = mixing.mix(docs, mixing.flattened_weights(docs), epochs=20)
    assert mixed.columns == [*docs.columns, "copy"] and all(row[name] == name for row in mixed.collect() for name in names)
    scored = language.with_language(docs, None).select("doc_id", quality.quality_score(F.col("text"), None).alias("own"), "score", "lang_pred")
    assert {tuple(row)[1:] for row in scored.collect()} == {(0.5, 0.0, "und")}

"""Exact and near duplicates, and the fingerprint search, against brute force."""

import hashlib
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from claimflow.llm import exact_dedup, fingerprints, near_dedup


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups(spark):
    rng = random.Random(2)
    texts = [None, "", "Ab c", "aB C", "É", "é", "x" * 70_000, "X" * 70_000, *(f"text {i}" for i in range(30))]
    rows = [(i, rng.choice(texts), "k") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(lowered(text), []).append(i)
    found = {row["doc_id"]: row for row in exact_dedup.repeated_texts(docs).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        row, group = found[i], groups[lowered(text)]
        assert (row["keep_id"], row["group_size"]) == (max(group), len(group))
        assert bytes(row["digest"]) == hashlib.sha256(lowered(text).encode()).digest()
    left = exact_dedup.drop_repeats(docs)
    assert left.columns == docs.columns
    assert sorted(row["doc_id"] for row in left.collect()) == sorted(map(max, groups.values()))


def test_exact_groups_of_none_and_one(spark):
    docs = spark.createDataFrame([(7, None)], "doc_id long, text string")
    assert exact_dedup.repeated_texts(docs.limit(0)).count() == 0
    assert exact_dedup.repeated_texts(docs).first()["keep_id"] == 7


def test_perfect_hash_has_a_slot_for_each_digest():
    digests = [hashlib.sha256(b"%d" % i).digest() for i in range(20_000)]
    words = exact_dedup._words(digests)
    sizes, bits = exact_dedup.build_hash(words)
    assert sorted(exact_dedup.find_slots(words, sizes, bits)) == list(range(len(digests)))


def test_index_in_shards_finds_known_texts(spark):
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), F.unhex(F.sha2((F.col("id") % 1000).cast("string").cast("binary"), 256)).alias("digest"))
    known = texts.where("doc_id < 600")
    groups = exact_dedup.look_up(exact_dedup.build_index(known, 5), texts.where("doc_id >= 600"), 5).collect()
    assert len(groups) == 1000 and all(row["group_size"] == 3 for row in groups)
    assert sum(row["known"] for row in groups) == 600
    assert {row["keep_id"] for row in groups} == set(range(2000, 3000))


def simhash(text):
    words = lowered(text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] if len(words) >= 4 else [b" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(values, most):
    """Smallest position that each one reaches through links of at most `most` bits."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            low = min(label[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= most)
            if low < label[i]:
                label[i], changed = low, True
    return label


def test_near_groups(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "ONE", "one two three", "a b c d"]
    for _ in range(25):
        text = rng.choices(words, k=150)
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 5)):
            text = text[:]
            text[rng.randrange(len(text))] = "new"
            texts.append("\t ".join(text))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    found = sorted(near_dedup.near_groups(docs).collect())
    values = [simhash(t) for t in texts]
    assert [row["fingerprint"] for row in found] == [f"{v:016x}" for v in values]
    expected = reachable(values, 4)
    assert [row["component_id"] for row in found] == expected
    assert len(set(expected)) < len(texts) - 20
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and {row["doc_id"] for row in left.collect()} == set(expected)
    assert near_dedup.near_groups(docs.limit(0)).count() == 0


def test_every_near_pair_is_connected():
    """Clusters of fingerprints, chains at the limit, and single ones."""
    rng = np.random.default_rng(6)
    for trial in range(30):
        values = {int(rng.integers(0, 1 << 63))}
        while len(values) < 120:
            base = rng.choice(sorted(values)) if rng.random() < 0.7 else rng.integers(0, 1 << 63)
            for bit in rng.integers(0, 64, rng.integers(1, 6)):
                base = int(base) ^ (1 << int(bit))
            values.add(int(base))
        for block in (0, 0xFFF):
            prints = np.array(sorted(values), np.uint64)
            prints = prints[np.lexsort((near_dedup.gray_rank(prints), prints & np.uint64(block)))]
            groups = near_dedup.linked_groups(prints, block, 4)
            near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & ((prints[:, None] ^ prints) & np.uint64(block) == 0)
            label = np.arange(len(prints))
            for _ in range(len(prints)):
                label = np.where(near, label, len(prints)).min(axis=1)
            assert (groups == label).all(), (trial, block)


def test_components_of_long_chains(spark):
    links = [(i + 1, i) for i in range(0, 60)] + [(100 + i, 100) for i in range(1, 50)] + [(300, 200), (300, 250)]
    found = near_dedup.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(row["a"], row["b"]) for row in found} == {(i, 0) for i in range(1, 61)} | {(100 + i, 100) for i in range(1, 50)} | {(250, 200), (300, 200)}


def test_fingerprint_search_finds_all_within_radius(spark):
    rng = random.Random(8)
    values = [rng.getrandbits(fingerprints.BITS) for _ in range(20)]
    for value in values[:]:
        for flips in (*range(1, 7), 9, 11, 12, 13, 14):
            near = value
            for bit in rng.sample(range(fingerprints.BITS), flips):
                near ^= 1 << bit
            values.append(near)
    size = fingerprints.BITS // 8
    rows = [(i, v.to_bytes(size, "big")) for i, v in enumerate(values + values[:5])] + [(-1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, fingerprint binary")
    classes = fingerprints.equal_classes(docs)
    for radius in (3, 12):
        found = sorted((int.from_bytes(r[0], "big"), *r[1:]) for r in fingerprints.near_classes(docs, classes, radius).collect())
        assert found == sorted((a, i, 1 + (i < 5), (a ^ b).bit_count()) for a in values for i, b in enumerate(values) if (a ^ b).bit_count() <= radius)


def test_fingerprints_follow_shared_terms(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(2000)]
    text = rng.choices(words, k=400)
    rows = [text, text, text[:200] + rng.choices(words, k=200), rng.choices(words, k=400)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)] + [(4, None), (5, "")], "doc_id long, text string")
    prints = docs.select("doc_id", fingerprints.fingerprint("text").alias("p"))
    other = prints.select(F.col("doc_id").alias("i"), F.col("p").alias("q")).where("i = 0")
    same, equal, half, none, *_ = [r[0] for r in prints.crossJoin(other).orderBy("doc_id").select(fingerprints.likeness(F.col("p"), F.col("q"))).collect()]
    assert same == equal == 1.0 and 0.3 < half < 0.8 and none < 0.3
    assert len({bytes(r["p"]) for r in prints.where("doc_id >= 4").collect()}) == 1

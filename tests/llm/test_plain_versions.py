"""Fingerprints, quality rules and the choice of shards against plain versions. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm import fingerprints, quality, sharding

SPACE = r"[\x20\x09-\x0D]+"


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def plain_signature(text, k, selected):
    """Numbered k-mers with the smallest hashes, in text order, hashed in neighbouring pairs."""
    words, seen, codes = re.split(SPACE, text or ""), Counter(), []
    for place, _ in enumerate(words):
        code = 42
        for word in words[place : place + k]:
            code = xxh64_intdigest(word.encode(), code)
        height = (signed(code) >> 31) + (1 << 32)
        seen[height] += 1
        codes.append((min(height * seen[height], (1 << 33) - 1) - (1 << 32), place))
    chosen = [code & 0xFFFFFFFF for code, _ in sorted(sorted(codes)[:selected], key=lambda c: c[1])]
    found = set()
    for i, _ in enumerate(chosen):
        code = 42
        for value in chosen[i : i + 2]:
            code = xxh64_intdigest(value.to_bytes(8, "little"), code)
        found.add(code & 0xFFFFFFFF)
    return sorted(found)


def test_fingerprints_equal_a_plain_signature(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "one", " a b  a b\ta b ", "a " * 700, "é ñ 変 " * 90]
    texts += [" ".join(rng.choices([f"w{i}" for i in range(words)], k=size)) for words in (3, 40, 5000) for size in (20, 48, 200, 1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for k, selected in ((2, 48), (3, 10)):
        got = {r.id: r.s for r in df.select("id", fingerprints.order_min_hash(F.col("text"), k, selected).alias("s")).collect()}
        assert got == {i: plain_signature(t, k, selected) for i, t in enumerate(texts)}


def is_bad(text):
    words, lines = [w for w in re.split(SPACE, text) if w], [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n, letters = len(words), re.findall(r"[A-Za-z]|[^\x00-\x7F]", "".join(words))
    size = sum(len(c.encode()) for c in "".join(words))
    letter_bytes = sum(len(c.encode()) for c in letters)
    windows = [tuple(words[i : i + 3]) for i in range(n - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    return (
        10 * len(re.findall(r"[#*$%&|<>]", text)) > n or 10 * (len(lines) - len(set(lines))) > 4 * len(lines)
        or not 2 * n <= sum(map(len, words)) <= 12 * n or (letter_bytes / size if size else 0) < 0.5
        or (sum(c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for c in letters) / letter_bytes if letters else 0) > 0.5 or 2 * len(repeated) > n
    )


def test_a_text_is_rejected_if_any_rule_rejects_it(spark):
    rng = random.Random(9)
    parts = ["word", "other", "Señor", "LOUD", "SHOUT", "#", "12345", "a", "line\n", "line\n", "$5", "averyveryverylongword", "\t", "変換"]
    plain = [f"w{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    texts = [None, "", "\n\n"]
    for _ in range(600):
        mixed = rng.sample(plain, rng.randrange(1, 60)) + rng.choices(rng.sample(parts, 3), k=rng.randrange(40))
        texts.append(" ".join(rng.sample(mixed, len(mixed))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: is_bad(t or "") for i, t in enumerate(texts)}
    assert 50 < sum(expected.values()) < 550
    backwards = dict(reversed(quality.RULES.items()))
    for rules in (quality.RULES, backwards):
        assert {r.doc_id: r.rejected_by is not None for r in quality.judge(docs, rules).collect()} == expected


def test_each_vector_goes_to_the_highest_dot_product():
    rng = np.random.default_rng(2)
    vectors, weights = rng.integers(0, 40, (120, 3)).astype(float), (50.0, 1.0, 1.0)
    shares = (vectors / vectors.sum(axis=0)).tolist()
    left, chosen = [[1 / 6] * 3 for _ in range(6)], sharding.choose_shards(vectors, 6, weights)
    for i in sorted(range(len(shares)), key=lambda i: -max(shares[i])):
        fits = [sum(room * size * weight for room, size, weight in zip(own, shares[i], weights)) for own in left]
        assert np.isclose(fits[chosen[i]], max(fits), rtol=1e-9)
        left[chosen[i]] = [room - size for room, size in zip(left[chosen[i]], shares[i])]
    assert sharding.choose_shards(np.zeros((2, 3)), 3).tolist() == [0, 0]

"""Near-duplicates by shingle overlap against brute force, on texts made for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from aerolake.llm import minhash


def _set(text, width):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def _brute(rows, width, percent):
    """(key, size, smallest key reachable) by comparing all pairs."""
    sets = [_set(text, width) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if label[i] != label[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    smallest = {}
    for (key, _), group in zip(rows, label):
        smallest[group] = min(key, smallest.get(group, key))
    return sorted((key, len(s), smallest[group]) for (key, _), s, group in zip(rows, sets, label))


def _texts(rng):
    """Families of edited copies, passages that many texts share, and odd texts."""
    words = [f"w{i}" for i in range(4000)]
    passage = rng.choices(words, k=60)
    out = ["", None, " \n", "one", "ONE", "one two", "One  two", "é a b", "É a b", "a b c d e f", "A b c\td e f"]
    for family in range(12):
        base = rng.choices(words, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, 40)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 8)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    for _ in range(60):
        own = rng.choices(words, k=rng.randint(5, 60))
        out.append(" ".join(own + passage))
    return out + out[20:60]


def test_groups_match_brute_force(spark):
    for seed, width, percent in ((1, 2, 80), (2, 5, 80), (3, 2, 60)):
        rng = random.Random(seed)
        texts = _texts(rng)
        rows = list(zip(rng.sample(range(10000), len(texts)), texts))
        table = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, token string")
        got = minhash.near_duplicates(table, width=width, percent=percent).collect()
        assert sorted(map(tuple, got)) == _brute(rows, width, percent)


def test_rows_without_a_key_and_empty_tables(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "alone here"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = minhash.near_duplicates(table, width=2).collect()
    assert sorted((r["doc_id"] or 0, r["size"], r["component_id"] or 0) for r in got) == [
        (0, 0, 0), (0, 1, 0), (0, 3, 7), (7, 3, 7), (7, 3, 7)
    ]
    assert minhash.near_duplicates(table.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(5)
    shares = []
    for _ in range(200):
        both, a, b = np.split(rng.integers(0, 1 << 63, 500, np.uint64), [400, 450])
        first, second = minhash.signatures([np.append(both, a), np.append(both, b)])
        shares.append((first == second).mean())
    # Three hashes agree with a chance of 0.8 to the third power.
    assert abs(np.mean(shares) - 0.512) < 0.02 and np.std(shares) < 0.11
    assert minhash.least_matches(80) == 4

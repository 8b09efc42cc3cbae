"""Periodic runs against a search of every lag at every word."""

import random

import pytest

from adpulse.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, min_words=24, repeats=3):
    found, seen = [], set()
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, repeats * q) and (i, j + q) not in seen:
                seen.add((i, j + q))
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def test_runs_equal_a_full_search():
    rng = random.Random(3)
    docs = []
    for _ in range(400):
        words = []
        while len(words) < rng.choice([0, 20, 60, 300]):
            part = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 40))]
            words += part * rng.choice([1, 1, 3, 5]) + part[:rng.randint(0, len(part))]
        docs.append(" ".join(words).encode())
    expected = [plain_runs(d.decode().split()) for d in docs]
    assert sum(map(bool, expected)) > 100 and max(map(len, expected)) > 2
    assert find_runs(docs, 24, 3) == expected


def test_a_very_long_repeated_text():
    words = [f"w{i}" for i in range(70)]
    text = " ".join(["before"] + words * 4000 + ["after"]).encode()
    assert find_runs([text], 24, 3) == [[(1, 280_000, 70)]]


def test_two_words_in_an_order_that_defeats_prefix_hashes():
    order = [bin(i).count("1") % 2 for i in range(4096)]  # Thue-Morse: no run of three anywhere
    assert find_runs([" ".join("xy"[i] for i in order).encode()], 24, 3) == [[]]


def test_odd_rows(spark):
    texts = [None, "", " \n ", "one", "a " * 24, "a " * 23, "A a " * 12, "x\ty\n" * 12 + "z", "a " * 24, "é ü ü " * 9]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = periodic_runs(docs).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed == plain_collapsed([w.decode() for w in words], runs)
    assert [len(r.runs) for r in rows] == [0, 0, 0, 0, 1, 0, 1, 1, 1, 0]
    assert periodic_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(docs, repeats=2)

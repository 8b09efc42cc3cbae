"""Personal data: patterns against the plain expressions, the learned field on lines it has not seen."""

import hashlib
import random
import re

import numpy as np
import pytest

from adpulse.llm.personal_data import (KINDS, LABELS, WordField, _best_paths, field_spans, find_personal_data, labelled_lines,
                                       pattern_spans, personal_data_report, word_features)

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    """The expressions as they are written, leftmost first, and the checks on each match."""
    spans = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) <= 255
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn or kind == 3 and 10 <= len(digits) <= 15):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


@pytest.fixture(scope="module")
def field():
    return WordField(labelled_lines())


def test_patterns_equal_the_plain_expressions():
    rng = random.Random(11)
    parts = ["@", ".", "a", "b-c", "9", "12", "300", " ", "+", "-", "(", ")", "é", "_", "4111 1111 1111 1111", "1.2.3.4", "000", "\n", "@x.y", "+1 55"]
    found = 0
    for _ in range(30_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 10_000


def test_patterns_take_linear_time_on_long_runs():
    for text in ("a" * 400_000, "1" * 400_000, "1." * 200_000, "@a" * 200_000, "+1" * 200_000, "1 " * 200_000):
        assert not [s for s in pattern_spans(text) if s[1] in (0, 2, 3)]


def test_field_finds_other_spellings_in_new_lines(field):
    # Invented people and numbers.
    lines = [("Please ring (020) 555-7781 after six", 3), ("her mail is tom at example dot org", 0), ("the card 5500 0000 0000 0005 9 was stolen", 2),
             ("office: 212-555-0147.", 3), ("from 2001:db8:85::7 last night", 1), ("Kim [at] example [dot] net wrote", 0), ("no one 4929123412341234 here", 2)]
    found = field_spans(field, [t.encode() for t, _ in lines])
    assert [[k for _, k, _ in spans] for spans in found] == [[k] for _, k in lines]
    new = labelled_lines(seed=99)
    spans = field_spans(field, [t.encode() for t, _ in new])
    right = sum([(KINDS[k], s, e) for s, k, e in got] == [(k, len(t[:s].encode()), len(t[:e].encode())) for s, e, k in want]
                for (t, want), got in zip(new, spans))
    assert right >= 0.95 * len(new)


def test_field_leaves_other_text_alone(field):
    texts = ["In 2019 we sold 12,500 units at $3.99 each.", "see section 4.2.1 on page 117", "token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\"",
             "The quick brown fox looks at the lazy dog.", "am 3. Oktober 1990 um 12:30 Uhr", "word*** word&&& word%%% at%%% noon"]
    assert field_spans(field, [t.encode() for t in texts]) == [[]] * len(texts)


def test_labels_are_the_best_path_of_the_whole_text(field):
    rng = np.random.default_rng(1)
    docs = [t.encode() for t, _ in labelled_lines(seed=5)]
    hashes, small, _, _, bounds = word_features(docs)
    before = field.steps
    try:
        field.steps = rng.normal(size=(len(LABELS), len(LABELS))).astype(np.float32) * 2
        field.steps[0, 0] = 5
        labels = field.label(hashes, small, bounds)
        for a, b in zip(bounds, bounds[1:]):
            edge = np.zeros((2, b - a), bool)
            edge[0, 0] = edge[1, -1] = True
            score = field._scores(field.weights, field.rows(hashes[a:b], small[a:b]), *edge)
            assert (_best_paths(score[None], field.steps, np.ones((1, b - a), bool))[0] == labels[a:b]).all()
    finally:
        field.steps = before


def test_odd_rows(spark):
    texts = [None, "", " ", "ü é: max@example.com, ruf (030) 555-1234 an", "1.2.3.4", "x" * 200_000, "1.2.3.4"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end, s.by_pattern) for s in r.spans] for r in rows] == [
        [], [], [], [("email", 5, 20, True), ("phone", 26, 40, False)], [("ip", 0, 7, True)], [], [("ip", 0, 7, True)]]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_report_gives_counts_and_digests_of_the_patterns(spark, sf0001):
    rows = {r.doc_id: r for r in personal_data_report(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        spans, row = plain_spans(doc.text or ""), rows[doc.doc_id]
        listed = [f"{KINDS[k]}:{s}:{e}" for s, k, e in spans]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))

"""Short items and values of unusual form are looked for like any others."""

from adpulse.llm.decontamination import find_benchmark_passages
from adpulse.llm.secret_scan import find_secrets

# Invented credentials; none of them was ever in use.
SHORT_OR_ODD = [('password = "kX9vQ2mLp4"', "kX9vQ2mLp4"), ("db_password: zQwRtPlKxVbN", "zQwRtPlKxVbN"),
                ("secret='p$Xw#9kQ!v2z'", "p$Xw#9kQ!v2z"), ("postgres://app:Vq7xW2pLz9@db.example.com/main", "Vq7xW2pLz9")]
HARMLESS = ["password: required", "your token = none", "see http://example.com:8080/a@b", "The secret: patience and time", "at 12:30 the auth service stopped"]


def test_named_credentials_of_any_length_and_signs_are_found(spark):
    known = [f'the token = "{i:02d}aF9kLmQ{i * 7919 % 1000:03d}zXcVbR" was there' for i in range(40)]
    plain = [f"commit {i:02d}ab45cd67ef89ab01cd23ef45ab67cd89ef0123 and order 20260101{i:04d}77" for i in range(40)]
    texts = [t for t, _ in SHORT_OR_ODD] + HARMLESS + known + plain
    docs = spark.createDataFrame([(i, f"some words before it, {t} and some words after it") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.value) for r in find_secrets(docs).collect() if r.doc_id < len(SHORT_OR_ODD + HARMLESS)}
    assert found == {(i, value) for i, (_, value) in enumerate(SHORT_OR_ODD)}


def test_short_benchmark_items_are_searched_exactly(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "forty two"), (3, "What is the capital?"), (4, ""), (5, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "well, yes it is"), (2, "yesterday or eyes"), (3, "it was Forty\n two then"), (4, "fourty two"),
                                  (5, "what is  the capital? YES"), (6, None), (7, "yes")], "doc_id long, text string")
    rows = find_benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 1), (3, 2), (5, 1), (5, 3), (7, 1)}
    assert {(r.doc_id, r.start_byte, r.end_byte) for r in rows if r.item_id == 1} == {(1, 6, 9), (5, 22, 25), (7, 0, 3)}

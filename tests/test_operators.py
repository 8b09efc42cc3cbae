"""Operators against plain-Python versions on small invented rows, with a hot key holding a
third of the rows, NULL keys and repeated rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.functions import whole_number
from adpulse.operators import pairs, rates
from adpulse.operators.ranking import competition_rank, dense_rank_within, top_k_per_group

SCHEMA = ("click int, impression int, ad_id string, query_id string, user_id string, "
          "depth int, position int")


def _rows(n=600, seed=3):
    # made up for the test: user '0' is hot, some keys and counts are NULL, rows repeat
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        user = "0" if i % 3 == 0 else rnd.choice(["u1", "u2", " u1", None, "u3"])
        ad = rnd.choice(["a1", "a2", "a3", None])
        query = rnd.choice(["q1", "q2", None])
        depth = rnd.choice([0, 1, 2, 3, None])
        pos = rnd.choice([1, 2, 3, 4, None])
        imp = rnd.choice([0, 1, 2, 5, None])
        click = rnd.choice([0, 1, None]) if imp is not None else None
        out.append((click, imp, ad, query, user, depth, pos))
    return out + out[:40]


def _rate_norm(rows, key_idx):
    sums = defaultdict(lambda: [None, None])
    for r in rows:
        k = tuple(r[i] for i in key_idx)
        for j in (0, 1):
            if r[j] is not None:
                sums[k][j] = (sums[k][j] or 0) + r[j]
    out = []
    for r in rows:
        c, i = sums[tuple(r[j] for j in key_idx)]
        rate = None if c is None or not i else float(c) / float(i)
        if rate is None or r[5] is None or r[6] is None or r[5] == 0:
            out.append(None)
        else:
            out.append(rate * (float(r[6]) / float(r[5])))
    return out


@pytest.mark.parametrize("keys,idx", [(["user_id"], (4,)), (["ad_id", "query_id"], (2, 3))])
def test_rate_join_back_matches_python(spark, keys, idx):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(tuple(r[:7]), r[7]) for r in rates.attach_rate(df, keys, "x").collect()]
    want = list(zip(rows, _rate_norm(rows, idx)))
    assert len(got) == len(want)
    for (ra, a), (rb, b) in zip(sorted(got, key=str), sorted(want, key=str)):
        assert ra == rb
        assert (a is None and b is None) or abs(a - b) < 1e-12


def test_top_pairs_break_ties_by_keys_nulls_last(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    counts = defaultdict(int)
    for r in rows:
        counts[(r[2], r[3])] += 1
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0] is None, kv[0][0] or "",
                                                   kv[0][1] is None, kv[0][1] or ""))
    for n in (1, 3, 5, 100):
        got = [(r.ad_id, r.query_id, r.pair_count) for r in pairs.top_pairs(df, n).orderBy("rank").collect()]
        assert got == [(a, q, c) for (a, q), c in order[:n]]
        kept = pairs.keep_top_pairs(df, n).count()
        assert kept == sum(c for _, c in order[:n])


def test_top_k_per_group_with_a_hot_group(spark):
    rows = [("hot", f"v{i:03d}", i % 7) for i in range(300)] + [("cold", "a", 1), ("cold", "b", 1), (None, "z", 4)]
    df = spark.createDataFrame(rows, "g string, v string, n int")
    got = {(r.g, r.rank): r.v for r in
           top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("v").asc()], 3).collect()}
    want = {}
    for g in {"hot", "cold", None}:
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        for i, r in enumerate(ranked):
            want[(g, i + 1)] = r[1]
    assert got == want


def test_competition_rank_shares_ties_and_puts_null_last(spark):
    vals = [5, 3, 5, None, 1, 3, 3, None, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, clicks long")
    got = {r.id: r.r for r in competition_rank(df, "clicks", "r").collect()}
    for i, v in enumerate(vals):
        better = sum(1 for w in vals if w is not None and (v is None or w > v))
        assert got[i] == 1 + better


def test_dense_rank_within_groups_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["c1", "c2", "c3"]), f"k{i}", rnd.randint(1, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "column string, value string, rows long").repartition(5)
    got = {(r.column, r.value): r.pos for r in
           dense_rank_within(df, "column", [F.col("rows").desc(), F.col("value").asc()], "pos").collect()}
    for c in ("c1", "c2", "c3"):
        ranked = sorted([r for r in rows if r[0] == c], key=lambda r: (-r[2], r[1]))
        for i, r in enumerate(ranked):
            assert got[(c, r[1])] == i


def test_whole_number_parsing(spark):
    cases = {
        "3\r": None, "3\n": None, "1": 1, " 2": 2, "-3 ": -3, "007": 7, "2147483647": 2147483647,
             "2147483648": None, "-2147483649": None, "1.5": None, "x": None, "NaN": None,
             "+1": None, "": None, "١": None, "１": None, " ": None, "1 2": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", whole_number(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_text_files_keep_odd_values(spark, scratch_dir):
    from adpulse.sources import text
    # made-up values that are awkward in text files
    rows = [(None, None), (" ", None), ("a\rb", "c\r"), ('q"u', "back\\slash"), ("", "\t"), ("x", "1|2"), ("\r", "")]
    df = spark.createDataFrame(rows, "k string, v string")
    text.write_tsv(df, f"{scratch_dir}/plain", header=False)
    text.write_csv(df, f"{scratch_dir}/headed")
    for back in (text.read_tsv(spark, f"{scratch_dir}/plain", df.schema, header=False),
                 text.read_csv(spark, f"{scratch_dir}/headed", df.schema)):
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    with pytest.raises(Exception, match="column v holds a line feed"):
        text.write_csv(spark.createDataFrame([("a", "b\nc")], "k string, v string"), f"{scratch_dir}/split")


def test_a_path_without_a_day_has_no_log_day(spark):
    from adpulse.operators.delivery import log_day
    df = spark.createDataFrame([("train/day=2026-03-02/a.tsv",), ("train/a.tsv",), ("day=2026-99-99/",)], "p string")
    assert [str(r[0]) for r in df.select(log_day(F.col("p"))).collect()] == ["2026-03-02", "None", "None"]


def test_ingest_continues_after_a_batch_without_lines(spark, scratch_dir):
    from datetime import datetime

    from adpulse.columns import LINES_SCHEMA
    from adpulse.plans.ingest import ingest_lines, read_quarantine, read_valid
    table = f"{scratch_dir}/table"
    line = "\t".join(["1", "2", "u", "a", "b", "3", "1", "q", "k", "t", "d", "7"])  # made-up log line
    values = {"source_file": "train/day=2026-03-02/a.tsv", "line_no": 1, "line": line, "arrived_at": datetime(2026, 3, 3)}
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LINES_SCHEMA.fields)
    one = spark.createDataFrame([tuple(values[c] for c in LINES_SCHEMA.fieldNames())], columns)
    for batch in (one.limit(0), one, one):
        ingest_lines(spark, batch, table)
    assert (read_valid(spark, table).count(), read_quarantine(spark, table).count()) == (1, 0)


def test_rows_of_a_frequent_key_stay_in_their_partitions(spark):
    from adpulse.operators.enrich import attach_lookup, attach_skewed_lookup
    log = spark.range(0, 4000, 1, 8).selectExpr("if(id % 4 = 0, concat('u', id), if(id % 4 = 1, null, 'often')) user_id", "id")
    lookup = log.select("user_id").distinct().union(spark.sql("select 'often'")).selectExpr("user_id", "'1' gender")
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, ["-1", "false"]):
            spark.conf.set(name, value)
        found = attach_skewed_lookup(log, lookup, "user_id", ["gender"])
        assert max(len(p) for p in found.rdd.glom().collect()) < 1500  # 'often' has 4000 result rows
        assert sorted(map(str, found.collect())) == sorted(map(str, attach_lookup(log, lookup, "user_id", ["gender"]).collect()))
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)


def test_rows_without_texts_are_those_of_the_star_join_and_move_once(spark):
    from adpulse.columns import LOOKUPS, PROFILE_COLUMNS
    from adpulse.operators.enrich import enrich, enrich_without_texts
    keys = [key for key, _ in LOOKUPS.values()]
    # made-up keys: some missing from a lookup, some listed twice, some NULL
    log = spark.range(0, 300, 1, 4).selectExpr("id", "concat('wide', id) display_url", *[
        f"if(id % {7 + i} = 0, null, concat('k', id % {11 + i})) {key}" for i, key in enumerate(keys)])
    lookups = {name: spark.range(1, 40).selectExpr(f"if(id < 4, null, concat('k', if(id > 30, id - 25, id - 3))) {key}", *[
        f"cast(id as string) {c}" for c in payload]) for name, (key, payload) in LOOKUPS.items()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = enrich_without_texts(log, lookups)
        expected = enrich(log, lookups).select(*log.columns, *PROFILE_COLUMNS)
        moved = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        assert moved(found) == 2 and moved(expected) == 10
        count = lambda df: sorted(map(str, df.groupBy(*df.columns).count().collect()))
        assert found.columns == expected.columns and count(found) == count(expected) != []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

import os
import re
from collections import Counter

import pytest

from adpulse.plans import handover, ingest, preparation, report_jobs as rj
from adpulse.plans.model_jobs import ModelRun
from adpulse.plans.staging import run_stage
from adpulse.sources.tables import read_log_lines
from tests.oracle import assert_same, duck

WHOLE = re.compile(r"^ *-?[0-9]+ *$")


def _number(text):
    if text is None or not WHOLE.match(text):
        return None
    v = int(text.strip())
    return v if -2**31 <= v < 2**31 else None


def _classify(source_file, line):
    """Plain-Python statement of the line classes."""
    stripped = line[:-1] if line.endswith("\r") else line
    f = stripped.split("\t")
    train = source_file.startswith("train/")
    if stripped == "":
        return "blank"
    if f[0] in ("Click", "DisplayURL"):
        return "header"
    if train:
        if len(f) != 12:
            return "wrong_width"
        nums = [f[i] for i in (0, 1, 5, 6)]
    else:
        off = 2 if len(f) >= 12 and f[0] == "" and f[1] == "" else 0
        if not (len(f) == 10 or (len(f) == 12 and off == 2)):
            return "wrong_width"
        nums = [f[off + 3], f[off + 4]]
    if any(_number(x) is None for x in nums):
        return "bad_number"
    if '"' in line:
        return "has_quote"
    if line.endswith("\r"):
        return "has_cr"
    return "ok"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_line_classes_match_plain_python(spark, folder):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.feed, r["class"]): r.lines for r in rj.malformed_line_report_job(spark, data).collect()}
    lines = read_log_lines(spark, data).select("source_file", "line").collect()
    want = Counter((r.source_file.split("/")[0], _classify(r.source_file, r.line)) for r in lines)
    assert got == dict(want)


CASES = [
    (rj.scan_log_tsv_job, rj.SCAN_LOG_TSV_SQL),
    (rj.project_test_log_job, rj.PROJECT_TEST_LOG_SQL),
    (ingest.ingest_log_lines_job, ingest.INGEST_LOG_LINES_SQL),
    (ingest.ingest_unlabelled_lines_job, ingest.INGEST_UNLABELLED_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lines_match_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_ingest_rerun_adds_nothing(spark, odd, scratch_dir):
    lines = read_log_lines(spark, odd)
    table = f"{scratch_dir}/typed"
    ingest.ingest_lines(spark, lines, table, "train")
    first = ingest.read_valid(spark, table).count()
    quarantined = ingest.read_quarantine(spark, table).count()
    ingest.ingest_lines(spark, lines, table, "train")
    ingest.ingest_lines(spark, lines.where("arrived_at > '2026-03-15'"), table, "train")
    assert ingest.read_valid(spark, table).count() == first
    assert ingest.read_quarantine(spark, table).count() == quarantined
    _, identified = duck(odd, "SELECT count(DISTINCT (source_file, line_no)) FROM ad_log_lines "
                              "WHERE starts_with(source_file, 'train/')")
    assert first + quarantined == identified[0][0]
    keys = ingest.read_valid(spark, table).union(
        spark.read.parquet(table).where("status = 'quarantined'").select(*ingest.read_valid(spark, table).columns))
    assert keys.select("source_file", "line_no").distinct().count() == first + quarantined


def test_ingest_in_two_parts_equals_one_pass(spark, odd, scratch_dir):
    lines = read_log_lines(spark, odd)
    table = f"{scratch_dir}/parts"
    ingest.ingest_lines(spark, lines.where("arrived_at < '2026-03-15'"), table, "train")
    ingest.ingest_lines(spark, lines, table, "train")
    assert_same(ingest.read_valid(spark, table), odd, ingest.INGEST_LOG_LINES_SQL)


def test_prepare_stage_from_files(spark, sf001):
    assert_same(handover.prepare_enriched_log_job(spark, sf001), sf001,
                handover.PREPARE_ENRICHED_LOG_SQL)


def test_rate_stage_round_trip(spark, odd):
    assert_same(handover.rate_enriched_log_job(spark, odd), odd, preparation.RATED_LOG_SQL)


def test_rated_tsv_is_bit_exact(spark, odd):
    assert_same(handover.rated_tsv_round_trip_job(spark, odd), odd, preparation.RATED_LOG_SQL,
                digits=17)


def test_enriched_csv_round_trip(spark, odd):
    assert_same(handover.enriched_csv_round_trip_job(spark, odd), odd, preparation.ENRICHED_LOG_SQL)


def test_lookup_tsv_round_trip_is_exact(spark, odd):
    got = handover.scan_lookup_tsv_job(spark, odd)
    sql = " UNION ALL ".join(
        [f"SELECT '{t}' AS lookup, {k} AS key, {t} AS tokens, NULL::VARCHAR AS gender, NULL::INTEGER AS age FROM {t}"
         for t, k in [("query_tokens", "query_id"), ("keyword_tokens", "keyword_id"),
                      ("title_tokens", "title_id"), ("description_tokens", "description_id")]]
        + ["SELECT 'user_profile', user_id, NULL, gender, age FROM user_profile"])
    assert_same(got, odd, sql)


def test_stage_output_is_complete_or_absent(spark, scratch_dir):
    out = f"{scratch_dir}/s"
    three, five = (spark.range(n).write.csv for n in (3, 5))

    def stops_midway(path):
        three(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        run_stage(spark, out, stops_midway)
    assert os.listdir(scratch_dir) == []
    assert run_stage(spark, out, three, mode="reuse") == out
    assert spark.read.csv(f"{out}/*.csv").count() == 3
    run_stage(spark, out, five, mode="reuse")
    assert spark.read.csv(out).count() == 3
    with pytest.raises(FileExistsError):
        run_stage(spark, out, five)
    run_stage(spark, out, five, mode="overwrite")
    assert spark.read.csv(out).count() == 5
    assert [spark.read.csv(f"{scratch_dir}/{d}").count() for d in os.listdir(scratch_dir) if d != "s"] == [3]


@pytest.mark.parametrize("mode", ["error", "reuse"])
def test_a_folder_with_other_files_is_left_alone(spark, scratch_dir, mode):
    with open(f"{scratch_dir}/notes.txt", "w") as f:
        f.write("kept")
    with pytest.raises(FileExistsError):
        run_stage(spark, scratch_dir, spark.range(3).write.csv, mode)
    assert os.listdir(scratch_dir) == ["notes.txt"]


def test_stages_run_again_over_their_own_outputs(spark, sf0001, scratch_dir):
    log_path, lookups = handover.deliver_inputs(spark, sf0001, f"{scratch_dir}/inputs")
    counts = []
    for _ in range(2):
        rated = handover.build_rated_log(spark, log_path, lookups, f"{scratch_dir}/run", n=500)
        run = ModelRun(spark, rated=rated, out_dir=f"{scratch_dir}/run/model")
        counts.append((rated.count(), run.export_training_set(mode="reuse").count()))
    assert counts[0] == counts[1] and counts[0][0] == counts[0][1] > 0


def test_vector_column_is_rejected_by_text_sink(spark, scratch_dir):
    from pyspark.ml.linalg import Vectors
    from adpulse.sources.text import write_tsv
    df = spark.createDataFrame([(Vectors.dense([1.0]),)], ["features"])
    with pytest.raises(ValueError):
        write_tsv(df, f"{scratch_dir}/v")


def test_quarantine_splits_the_log(spark, odd):
    q = handover.quarantine_invalid_rows_job(spark, odd)
    _, total = duck(odd, "SELECT count(*) FROM ad_log WHERE coalesce(click IS NULL OR impression IS NULL OR "
                         "depth IS NULL OR position IS NULL OR click < 0 OR impression < 0 OR click > impression "
                         "OR depth < 1 OR position < 1 OR position > depth, false)")
    assert q.count() == total[0][0]
    assert q.where("size(reasons) = 0").count() == 0


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = handover.reduced_training_log_job(spark, sf001, fraction=0.1, seed=7)
    b = handover.reduced_training_log_job(spark, sf001, fraction=0.1, seed=7)
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert ra == rb
    _, n = duck(sf001, "SELECT count(*) FROM ad_log")
    n = n[0][0]
    assert abs(len(ra) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5

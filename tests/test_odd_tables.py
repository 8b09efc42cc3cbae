"""Reports over an empty log keep their rows, and odd text survives the hand-over files."""

from adpulse.columns import LOG_SCHEMA, LOOKUP_SCHEMAS, LOOKUPS, IDENTIFIERS, UNLABELLED_SCHEMA
from adpulse.operators import quality, reports
from adpulse.sources import text
from adpulse.streaming import jobs


def test_reports_of_an_empty_log(spark):
    log, other = spark.createDataFrame([], LOG_SCHEMA), spark.createDataFrame([], UNLABELLED_SCHEMA)
    lookups = {name: spark.createDataFrame([], schema) for name, schema in LOOKUP_SCHEMAS.items()}
    assert {(r.rows, r.share) for r in quality.log_quality_report(log).collect()} == {(0, None)}
    assert {tuple(r) for r in reports.unseen_category_rate(log, other).collect()} == {(x, 0, 0, 0, None) for x in IDENTIFIERS}
    assert {tuple(r) for r in reports.lookup_coverage(log, lookups).collect()} == {(x, 0, 0, None, 0) for x in LOOKUPS}
    assert {tuple(r) for r in quality.null_key_blowup(log, lookups).collect()} == {(x, 0, 0, 0, 0) for x in LOOKUPS}


def test_streams_without_a_valid_line(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    spark.createDataFrame([], "source_file string, line_no long, line string, arrived_at timestamp").write.parquet(landing)
    for job, columns in ((jobs.stream_pair_counts, ["ad_id", "query_id", "pair_count"]),
                         (jobs.stream_ad_rates, ["ad_id", "clicks", "impressions", "click_rate"]),
                         (jobs.stream_top_pairs, ["rank", "ad_id", "query_id", "pair_count"])):
        found = job(spark, landing, f"{scratch_dir}/{job.__name__}")
        assert found.columns == columns and found.collect() == []


def test_every_text_survives_delimited_files(spark, scratch_dir):
    values = [None, "", "\u0001", "\u0000", "null", " ", '"', '""', "a,b\tc", "\\", "\\N", "\r", "é "]
    rows = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], LOOKUP_SCHEMAS["query_tokens"])
    for name, write, read in (("csv", text.write_csv, text.read_csv), ("tsv", text.write_tsv, text.read_tsv)):
        write(rows, f"{scratch_dir}/{name}")
        assert {int(r[0]): r[1] for r in read(spark, f"{scratch_dir}/{name}", rows.schema).collect()} == dict(enumerate(values))
    text.write_tsv(rows, f"{scratch_dir}/bare", header=False)
    assert {int(r[0]): r[1] for r in text.read_tsv(spark, f"{scratch_dir}/bare", rows.schema, header=False).collect()} == dict(enumerate(values))

"""Physical plan checks: filters reach the scan, no Python in the hot path, no whole-file window."""

from ratingflow.operators import ratings
from ratingflow.plans import jobs
from ratingflow.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(spark, df) -> str:
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_ingest_pushes_name_filter_and_prunes_columns(spark, small):
    raw = tables.movie_file_lines(spark, small)
    p = full_plan(spark, ratings.ingest_movie_files(raw))
    for pushed in ("StringStartsWith(file_name,mv_)", "StringEndsWith(file_name,.txt)", "Not(StringContains(line,:))"):
        assert pushed in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_no_python_evaluation_in_scoring(spark, small):
    for df in (jobs.scored_probe(spark, small), jobs.evaluate_stored_models(spark, small), jobs.rating_line_quality_report(spark, small)):
        p = plan(df)
        assert "EvalPython" not in p and "MapInPandas" not in p


def test_block_fill_window_is_partitioned_by_bucket(spark, small):
    p = jobs.forward_fill_header(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "_bucket" in p
    windows = [ln for ln in p.splitlines() if "Window [" in ln and "last(_header_id" in ln]
    assert windows and all("_bucket" in ln for ln in windows)


def test_rating_lines_are_read_without_other_columns(spark, small):
    p = full_plan(spark, tables.movie_file_lines(spark, small).select("line"))
    assert "ReadSchema: struct<line:string>" in p


def test_replaced_table_is_read_afresh(spark, tmp_path):
    path = tables.table_path(str(tmp_path), tables.PROBE_LINES)
    rows = [("probe.txt", 0, "1:"), ("probe.txt", 1, "7")]
    for n in (1, 2):
        spark.createDataFrame(rows[:n], "file_name string, line_no bigint, line string").coalesce(1).write.mode("overwrite").parquet(path)
        assert tables.probe_lines(spark, str(tmp_path)).count() == n


def test_labelling_aggregates_only_probed_pairs_and_before_joining(spark, small):
    p = jobs.labelled_probe(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # A plan lists the last step first: the join with the probe rows, the aggregate, and the filter by probed pairs below it.
    assert -1 < p.index("Join Inner") < p.index("min_by(rating") < p.index("Join LeftSemi")


def test_small_vector_sides_are_broadcast(spark, small):
    df = jobs.scored_probe(spark, small)
    df.write.format("noop").mode("overwrite").save()
    p = plan(df)
    assert p.count("BroadcastHashJoin") >= 2 or p.count("BroadcastExchange") >= 2

import os

from pyspark.sql import functions as F

from ratingflow.plans import jobs, prepare
from ratingflow.sources import text_files
from ratingflow.streaming import ingest


def multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


COLS = ["movie_id", "user_id", "rating", "rated_on"]


def test_movie_files_round_trip_by_pattern(spark, small, tmp_path):
    r = jobs.movie_ratings(spark, small)
    folder = str(tmp_path / "flat")
    text_files.write_movie_files(spark, r, folder)
    names = os.listdir(folder)
    assert all(n.startswith("mv_") or n.startswith("_") or n.startswith(".") for n in names)
    assert multiset(text_files.scan_ratings(spark, folder), COLS) == multiset(r, COLS)
    # files outside the pattern are not read
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not,a,rating,line\n")
    assert text_files.scan_ratings(spark, folder, text_files.CLUSTER_PATTERN).count() == r.count()


def test_small_splits_give_same_rows(spark, small, tmp_path):
    r = jobs.movie_ratings(spark, small)
    folder = str(tmp_path / "flat")
    text_files.write_movie_files(spark, r, folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scanned = text_files.scan_ratings(spark, folder)
        assert scanned.rdd.getNumPartitions() > 1
        assert multiset(scanned, COLS) == multiset(r, COLS)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_write_prepared_replaces(spark, small, tmp_path):
    t = jobs.training_set(spark, small)
    for fmt, per_movie in [("parquet", False), ("parquet", True), ("text", False), ("text", True)]:
        folder = str(tmp_path / f"{fmt}-{per_movie}")
        text_files.write_prepared(spark, t, folder, fmt, per_movie)
        back = text_files.write_prepared(spark, t, folder, fmt, per_movie)
        assert multiset(back, COLS) == multiset(t, COLS)


def test_prepare_and_filter_jobs(spark, small, tmp_path):
    from ratingflow.sources import tables

    out = str(tmp_path / "prep")
    args = (tables.movie_file_lines(spark, small), tables.probe_lines(spark, small), tables.qualifying_lines(spark, small))
    cols = COLS + ["line_no"]
    first = multiset(prepare.prepare_training_data(spark, *args, out, text=True), cols)
    t = prepare.prepare_training_data(spark, *args, out, text=True)
    expected = jobs.training_set(spark, small)
    assert first == multiset(expected, cols) == multiset(t, cols)
    p = spark.read.parquet(f"{out}/labelled_probe")
    assert t.join(p, ["movie_id", "user_id"], "left_semi").count() == 0
    assert multiset(text_files.scan_ratings(spark, f"{out}/training_text"), COLS) == multiset(expected, COLS)
    stored = str(tmp_path / "by_movie")
    r = jobs.movie_ratings(spark, small)
    prepare.store_ratings_by_movie(spark, r, stored)
    probed = {x.movie_id for x in p.select("movie_id").distinct().collect()}
    untouched = [d for d in os.listdir(stored) if d.startswith("movie_id=") and int(d.split("=")[1]) not in probed]
    before = {d: sorted(os.listdir(os.path.join(stored, d))) for d in untouched}
    filtered = prepare.filter_holdout_files(spark, p, stored, str(tmp_path / "work"))
    assert multiset(filtered, cols) == multiset(expected, cols)
    assert {d: sorted(os.listdir(os.path.join(stored, d))) for d in untouched} == before


def test_stream_restarts_without_loss_or_repeats(spark, small, tmp_path):
    from ratingflow.sources import tables

    lines = tables.movie_file_lines(spark, small).withColumn("_k", F.pmod(F.xxhash64("line_no", "file_name"), F.lit(4)))
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for k in range(4):
        lines.where(F.col("_k") == k).drop("_k").write.parquet(f"{landing}/b{k}")
        ingest.ingest_available(spark, f"{landing}/b*", sink, ckpt, max_files_per_trigger=1)
    ingest.ingest_available(spark, f"{landing}/b*", sink, ckpt)
    cols = COLS + ["line_no"]
    assert multiset(ingest.read_ingested(spark, sink), cols) == multiset(jobs.movie_ratings(spark, small), cols)


def test_filter_empties_a_fully_held_out_movie(spark, tmp_path):
    r = spark.createDataFrame(
        [(1, 10, 3.0, None, 1), (1, 11, 4.0, None, 2), (2, 10, 5.0, None, 1)],
        "movie_id int, user_id int, rating double, rated_on date, line_no bigint",
    )
    p = spark.createDataFrame([(1, 10, 3.0, 5), (1, 11, 4.0, 6)], "movie_id int, user_id int, rating double, line_no bigint")
    stored = str(tmp_path / "by_movie")
    prepare.store_ratings_by_movie(spark, r, stored)
    out = prepare.filter_holdout_files(spark, p, stored, str(tmp_path / "work"))
    assert [(x.movie_id, x.user_id) for x in out.collect()] == [(2, 10)]


def test_stream_fails_on_a_malformed_line(spark, tmp_path):
    import pytest

    rows = [("mv_0000001.txt", 0, "1:"), ("mv_0000001.txt", 1, "10,3,2005-01-01"), ("mv_0000001.txt", 2, "11,x,2005-01-01")]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(str(tmp_path / "in" / "b0"))
    with pytest.raises(Exception, match="malformed rating line"):
        ingest.ingest_available(spark, str(tmp_path / "in" / "b*"), str(tmp_path / "out"), str(tmp_path / "ckpt"))


def test_one_file_per_movie(spark, tmp_path):
    rows = [(m, u, 3.0, None) for u in range(200) for m in (1, 2, 3)]
    ratings = spark.createDataFrame(rows, "movie_id int, user_id int, rating double, rated_on date").repartition(4)
    text_files.write_movie_files(spark, ratings, str(tmp_path / "movies"))
    assert sorted(p.name for p in (tmp_path / "movies").glob("mv_*")) == ["mv_0000001.txt", "mv_0000002.txt", "mv_0000003.txt"]

"""What jobs leave in storage: split ratings, refreshed movies, chosen models and files by name."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ratingflow.operators import blocks, holdout
from ratingflow.operators import ratings as rating_lines
from ratingflow.plans import jobs, prepare, refresh
from ratingflow.session import new_run_dir
from ratingflow.sources import models, text_files
from tests.fixtures import MOVIE_FILES, PROBE

ROW = "movie_id int, user_id int, rating double, rated_on date, line_no bigint"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_hand_written_split(spark, lines, tmp_path):
    r = rating_lines.ingest_movie_files(lines(MOVIE_FILES))
    p = holdout.label_probe(blocks.ingest_probe_blocks(lines(PROBE)), r)
    # User 11 rated movie 1 twice; the first line counts.
    labelled = [(1, 11, 5.0), (1, 12, 4.0), (17770, 10, 2.0), (2, 13, 2.0)]
    assert rows(p.select("movie_id", "user_id", "rating")) == labelled
    assert rows(holdout.project_pairs(p)) == [(1, 11, 10), (1, 12, 80), (17770, 10, 60), (2, 13, 40)]
    assert len(rows(holdout.project_triples(r))) == 10 and rows(holdout.project_triples(r))[0] == (1, 10, 3.0)
    kept = rating_lines.drop_header_lines(lines({"mv_0000001.txt": ["1:", "10,3,2005-09-06", "", "11,4,2005-01-01 10:00:00"]}))
    assert rows(kept.select("line")) == [("",), ("10,3,2005-09-06",)]
    text_files.write_probe_text(p, str(tmp_path / "probe"))
    assert rows(text_files.scan_probe(spark, str(tmp_path / "probe"))) == labelled


@pytest.mark.parametrize("ordered", [True, False])
def test_ratings_are_split_in_one_write(spark, small, tmp_path, ordered):
    r, q = jobs.movie_ratings(spark, small), jobs.probe_pairs(spark, small)
    everything, training, labelled = prepare.split_ratings(spark, r, q, str(tmp_path / "split"), ordered)
    # Spark sorts all rows of a task to write a folder for each value.
    assert any(name.startswith("held_out=") for name in os.listdir(tmp_path / "split")) == ordered
    assert rows(everything) == rows(r) and rows(training) == rows(holdout.remove_holdout(r, labelled))
    assert rows(labelled) == rows(holdout.label_probe(q, r))


@pytest.mark.parametrize("small_pairs", [0, 1_000_000])
def test_split_is_the_same_with_and_without_a_broadcast(spark, small, monkeypatch, small_pairs):
    monkeypatch.setattr(holdout, "SMALL_PAIRS", small_pairs)
    r, q = jobs.movie_ratings(spark, small), jobs.probe_pairs(spark, small)
    first = r.groupBy("movie_id", "user_id").agg(F.min_by("rating", "line_no").alias("rating"))
    assert rows(holdout.label_probe(q, r)) == rows(q.join(first, ["movie_id", "user_id"]).select("movie_id", "user_id", "rating", "line_no"))
    plan = holdout.label_probe(q, r)._jdf.queryExecution().optimizedPlan().toString()
    (by_pair,) = [step for step in plan.splitlines() if "Join LeftSemi" in step]
    assert ("strategy=broadcast" in by_pair) == bool(small_pairs)


def test_sweeps_from_files_never_train_on_held_out_pairs(spark, small):
    paths = jobs._prepared_files(spark, small, new_run_dir(spark, "test-files"))
    trained = text_files.scan_ratings(spark, paths.training_text)
    assert trained.count() == jobs.training_set(spark, small).count() > 0
    assert trained.join(jobs.probe_pairs(spark, small), ["movie_id", "user_id"], "left_semi").count() == 0


def test_holdout_chunks_join_to_the_whole_index(spark):
    users = [(1, u % 5_000 * 3, 1.0, u) for u in range(12_000)] + [(2, 2**31 - 1, 1.0, 1), (2, 5, 1.0, 2)]
    p = spark.createDataFrame(users, "movie_id int, user_id int, rating double, line_no bigint")
    found = sorted(holdout.holdout_index_chunks(p, 7).collect())
    for whole in holdout.holdout_users_by_movie(p).collect():
        own = [r for r in found if r.movie_id == whole.movie_id]
        assert [r.chunk for r in own] == list(range(len(own))) and all(len(r.user_ids) == 7 for r in own[:-1])
        assert [u for r in own for u in r.user_ids] == whole.user_ids


def test_unreadable_movie_id_fails_the_write(spark, tmp_path):
    df = spark.createDataFrame([(100_000, 1, 3.0, None, 1)], ROW)
    with pytest.raises(Exception, match="no file name pattern"):
        text_files.write_movie_files(spark, df, str(tmp_path / "movies"))


def test_a_very_large_movie_is_written_by_several_tasks(spark, tmp_path):
    df = spark.range(200_000).select(F.lit(1).alias("movie_id"), F.col("id").cast("int").alias("user_id"), F.lit(3.0).alias("rating"), F.lit(None).cast("date").alias("rated_on"), F.col("id").alias("line_no")).repartition(8)
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        text_files.write_movie_files(spark, df, str(tmp_path / "movies"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len([n for n in os.listdir(tmp_path / "movies") if n.startswith("mv_")]) > 1
    assert text_files.scan_ratings(spark, str(tmp_path / "movies")).count() == 200_000


def test_refresh_replaces_only_what_changed_and_mends_a_stopped_run(spark, small, tmp_path):
    r, store = jobs.movie_ratings(spark, small), str(tmp_path / "store")
    ids = sorted(x.movie_id for x in r.select("movie_id").distinct().collect())
    absent, shorter = ids[0], ids[1]
    least = r.where(F.col("movie_id") == shorter).agg(F.min("line_no")).first()[0]
    prepare.store_ratings_by_movie(spark, r.where((F.col("movie_id") != absent) & ~((F.col("movie_id") == shorter) & (F.col("line_no") == least))), store)

    def files() -> dict:
        return {m: sorted(os.listdir(f"{store}/movie_id={m}")) for m in ids[2:]}

    before = files()
    found = {x.movie_id: x for x in refresh.refresh_changed_movies(spark, r, store, str(tmp_path / "one")).collect()}
    assert found[absent].change == "added" and found[absent].n_before == 0 and found[shorter].change == "changed"
    assert all(found[m].change == "unchanged" for m in ids[2:]) and files() == before
    assert rows(refresh.stored_ratings(spark, store)) == rows(r)
    # A made-up stop: one movie's rows are doubled and another's are lost.
    r.where(F.col("movie_id") == absent).drop("movie_id").write.mode("append").parquet(f"{store}/movie_id={absent}")
    r.where("false").drop("movie_id").write.mode("overwrite").parquet(f"{store}/movie_id={shorter}")
    refresh.refresh_changed_movies(spark, r, store, str(tmp_path / "two"))
    assert rows(refresh.stored_ratings(spark, store)) == rows(r)
    again = refresh.refresh_changed_movies(spark, r, store, str(tmp_path / "three"))
    assert {x.change for x in again.collect()} == {"unchanged"}

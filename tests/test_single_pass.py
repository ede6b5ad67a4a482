import pytest

from ratingflow.operators import bursts, holdout, ratings
from ratingflow.plans import jobs, prepare
from tests.fixtures import MOVIE_FILES, PROBE


@pytest.fixture
def folder(lines, tmp_path):
    lines(MOVIE_FILES).write.parquet(f"{tmp_path}/movie_file_lines.parquet")
    lines(PROBE).write.parquet(f"{tmp_path}/probe_lines.parquet")
    return str(tmp_path)


def reads_raw_ratings(df) -> bool:
    return any("movie_file_lines" in f for f in df.inputFiles())


def test_time_split_check_reads_written_ratings(spark, folder):
    assert not reads_raw_ratings(jobs.probe_time_split_check(spark, folder))


def test_holdout_filter_labels_the_probe_from_stored_ratings(spark, folder, monkeypatch):
    monkeypatch.setattr(prepare, "filter_holdout_files", lambda spark, labelled_probe, *_: labelled_probe)
    probe = jobs.filter_holdout_files(spark, folder)
    assert not reads_raw_ratings(probe)
    assert sorted(probe.collect()) == sorted(jobs.labelled_probe(spark, folder).collect())


def test_bursts_split_each_line_once(lines):
    plan = bursts.rating_bursts(ratings.ingest_movie_files(lines(MOVIE_FILES)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_only_ratings_of_probed_pairs_are_made_distinct(spark):
    q = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, 2, 3)], "movie_id int, user_id int, line_no long")
    r = spark.createDataFrame([(1, 1), (1, 1), (1, 3)], "movie_id int, user_id int")
    left = holdout.unlabelled_probe_pairs(q, r)
    assert [tuple(row) for row in left.collect()] == [(1, 2, 3)]
    assert "LeftSemi" in left._jdf.queryExecution().optimizedPlan().toString()

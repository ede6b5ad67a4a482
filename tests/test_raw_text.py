import os

from ratingflow.operators import blocks, holdout, ratings
from ratingflow.sources.raw_text import read_line_files
from tests.fixtures import MOVIE_FILES, PROBE


def write_files(folder, files, end="\n"):
    os.makedirs(folder, exist_ok=True)
    for name, texts in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(end.join(texts) + end)


def test_text_folder_gives_the_same_split(spark, tmp_path):
    movies, probe = str(tmp_path / "movies"), str(tmp_path / "probe")
    write_files(movies, MOVIE_FILES, end="\r\n")
    write_files(probe, PROBE)
    r = ratings.ingest_movie_files(read_line_files(spark, movies))
    q = blocks.ingest_probe_blocks(read_line_files(spark, probe))
    p = holdout.label_probe(q, r)
    assert sorted((x.movie_id, x.user_id, x.rating) for x in p.collect()) == [
        (1, 11, 5.0), (1, 12, 4.0), (2, 13, 2.0), (17770, 10, 2.0)
    ]


def test_positions_follow_the_file_across_small_splits(spark, tmp_path):
    folder = str(tmp_path / "long")
    texts = ["7:"] + [f"{u},{1 + u % 5},2005-01-01" for u in range(3000)]
    write_files(folder, {"mv_0000007.txt": texts})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = read_line_files(spark, folder, "mv_*")
        assert lines.rdd.getNumPartitions() > 1
        rows = sorted(lines.collect(), key=lambda r: r.line_no)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.line for r in rows] == texts
    assert len({r.line_no for r in rows}) == len(rows)


def test_prepare_from_text_files(spark, tmp_path):
    from ratingflow.plans import prepare
    from tests.fixtures import QUALIFYING

    movies, probe, qual = str(tmp_path / "m"), str(tmp_path / "p"), str(tmp_path / "q")
    write_files(movies, MOVIE_FILES)
    write_files(probe, PROBE)
    write_files(qual, QUALIFYING, end="\r\n")
    t = prepare.prepare_from_text_files(spark, movies, probe, qual, str(tmp_path / "out"))
    assert sorted((x.movie_id, x.user_id, x.rating) for x in t.collect()) == [
        (1, 10, 3.0), (2, 10, 4.0), (2, 11, 1.0), (3, 12, 5.0), (17770, 12, 3.0)
    ]


def test_text_is_not_shuffled(spark, tmp_path, capsys):
    folder = str(tmp_path / "plan")
    write_files(folder, MOVIE_FILES)
    read_line_files(spark, folder).explain()
    assert "SortMergeJoin" not in (plan := capsys.readouterr().out) and "BroadcastHashJoin" in plan

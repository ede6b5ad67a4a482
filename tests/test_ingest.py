import datetime

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ratingflow.operators import blocks, ratings
from tests.fixtures import MOVIE_FILES, PROBE, QUALIFYING, crlf

FAILS = (PySparkException, Py4JJavaError)


def triples(df):
    return sorted((r.movie_id, r.user_id, r.rating) for r in df.collect())


@pytest.mark.parametrize("ends", ["lf", "crlf"])
def test_ingest_movie_files_takes_id_from_file_name(lines, ends):
    files = MOVIE_FILES if ends == "lf" else crlf(MOVIE_FILES)
    r = ratings.ingest_movie_files(lines(files))
    assert r.count() == 10
    assert (3, 12, 5.0) in triples(r)
    row = r.where("movie_id = 1 and user_id = 10").first()
    assert row.rated_on == datetime.date(2005, 9, 6)


def test_ingest_ignores_header_id_and_stray_names(lines):
    files = {
        # made up for the test: a header naming another movie, a BOM header and a backup copy
        "mv_0000005.txt": ["7:", "1,4,2005-01-01"],
        "mv_0000006.txt": ["\ufeff6:", "2,3,2005-01-01 "],
        "mv_0000006.txt.bak": ["6:", "2,3,2005-01-01"],
    }
    assert triples(ratings.ingest_movie_files(lines(files))) == [(5, 1, 4.0), (6, 2, 3.0)]


def test_field_rules(lines):
    files = {
        "mv_0000001.txt": [
            "1:",
            "0042,4.0,2005-02-30",
            "7,5,2005-01-01,extra,fields",
            "8,2,",
            "   ",
            "",
            "9,1,2005-01-01 10:11:12",
            " 10 , 3 , 2004-12-31 ",
        ]
    }
    rows = {r.user_id: r for r in ratings.ingest_movie_files(lines(files)).collect()}
    assert sorted(rows) == [7, 8, 10, 42]
    assert rows[42].rating == 4.0 and rows[42].rated_on is None
    assert rows[7].rated_on == datetime.date(2005, 1, 1)
    assert rows[8].rated_on is None
    assert rows[10].rated_on == datetime.date(2004, 12, 31)


@pytest.mark.parametrize("bad", ["1,4", "x1,4,2005-01-01", "1,four,2005-01-01", "+1,4,2005-01-01"])
def test_malformed_rating_line_fails(lines, bad):
    with pytest.raises(FAILS):
        ratings.ingest_movie_files(lines({"mv_0000001.txt": ["1:", bad]})).count()


def test_malformed_line_fails_even_when_columns_are_pruned(lines):
    r = ratings.ingest_movie_files(lines({"mv_0000001.txt": ["1:", "1,x,2005-01-01"]}))
    with pytest.raises(FAILS):
        r.select("movie_id").count()


@pytest.mark.parametrize("ends", ["lf", "crlf"])
@pytest.mark.parametrize("per_bucket", [1, 2, 3, 1000])
def test_probe_blocks_any_bucket_size(lines, ends, per_bucket):
    probe = PROBE if ends == "lf" else crlf(PROBE)
    q = blocks.ingest_probe_blocks(lines(probe), lines_per_bucket=per_bucket)
    assert sorted((r.movie_id, r.user_id) for r in q.collect()) == [(1, 11), (1, 12), (1, 99), (2, 13), (17770, 10)]


def test_probe_blocks_trim_and_leading_zeros(lines):
    q = blocks.ingest_probe_blocks(lines({"probe.txt": ["5: ", "", "00123 ", "123", "  "]}))
    assert sorted((r.movie_id, r.user_id) for r in q.collect()) == [(5, 123), (5, 123)]


@pytest.mark.parametrize("probe", [["12", "1:", "13"], ["x:", "12"], ["1:", "12a"]])
def test_probe_without_header_or_bad_id_fails(lines, probe):
    with pytest.raises(FAILS):
        blocks.ingest_probe_blocks(lines({"probe.txt": probe}), lines_per_bucket=1).count()


def test_qualifying_payload_left_unparsed(lines):
    rows = blocks.ingest_qualifying_blocks(lines(crlf(QUALIFYING))).collect()
    assert sorted((r.movie_id, r.payload) for r in rows) == [(1, "13,2005-12-19"), (3, "10,2005-11-01")]
    parsed = ratings.parse_qualifying_payload(blocks.ingest_qualifying_blocks(lines(crlf(QUALIFYING))))
    assert sorted((r.movie_id, r.user_id, r.rated_on) for r in parsed.collect()) == [
        (1, 13, datetime.date(2005, 12, 19)),
        (3, 10, datetime.date(2005, 11, 1)),
    ]


def test_forward_fill_same_for_every_split(lines, spark):
    texts = ["5:"] + [str(i) for i in range(40)] + ["6:"] + [str(i) for i in range(25)] + ["5:", "99"]
    df = lines({"probe.txt": texts, "qualifying.txt": ["8:", "1,2005-01-01", "", "9:", "2,2005-01-02"]})
    expected = None
    for per_bucket in (1, 4, 7, 1000):
        got = sorted((r.file_name, r.line_no, r.movie_id) for r in blocks.fill_block_headers(df, per_bucket).collect())
        expected = expected or got
        assert got == expected
    assert len(expected) == 40 + 25 + 1 + 2


def test_parsers_of_flattened_lines(spark):
    df = spark.createDataFrame([("1,10,3,2005-01-01,extra", 1), ("1,10,3,soon", 2)], "line string, line_no bigint")
    rows = ratings.parse_ratings(df).collect()
    assert [(r.movie_id, r.user_id, r.rating, r.rated_on) for r in sorted(rows, key=lambda r: r.line_no)] == [
        (1, 10, 3.0, datetime.date(2005, 1, 1)),
        (1, 10, 3.0, None),
    ]
    for bad in ["1,10,3", "1,x,3,2005-01-01"]:
        with pytest.raises(FAILS):
            ratings.parse_ratings(spark.createDataFrame([(bad, 1)], "line string, line_no bigint")).count()
    with pytest.raises(FAILS):
        ratings.parse_probe(spark.createDataFrame([("1,2", 1)], "line string, line_no bigint")).count()


def test_a_computed_line_is_made_once(spark):
    rows = spark.createDataFrame([(1, 7, 4.0, datetime.date(2005, 1, 2), 0)], "movie_id int, user_id int, rating double, rated_on date, line_no long")
    parsed = ratings.parse_ratings(rows.select(ratings.render_rating_line().alias("line"), "line_no"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("date_format(") == 1
    assert parsed.first() == rows.first()

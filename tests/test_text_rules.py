from pyspark.sql import functions as F

from ratingflow.functions import decimal_text, is_blank, is_digit, is_plain_int, strip_cr
from ratingflow.operators import ratings
from ratingflow.plans import jobs


def test_one_trailing_carriage_return_goes(spark):
    df = spark.createDataFrame([("x\r\r",), ("x\r",), ("x",), ("a\rb",)], "s string")
    assert [r[0] for r in df.select(strip_cr("s")).collect()] == ["x\r", "x", "x", "a\rb"]


def test_decimal_text_reads_back_unchanged(spark):
    values = [1.2345678901234567e-05, -3e-10, 4.0, 3.25, 12345678.9, 1e7, 1.5e20, -2.5e9, 0.0]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(decimal_text(F.col("v"))).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t for t in texts) and all("." in t for t in texts)


def test_second_call_loads_the_stored_model(spark, small):
    first, second = (jobs.train_or_load(spark, small).first() for _ in range(2))
    assert second.loaded and second.model_path == first.model_path


def test_first_tests_accept_only_what_the_patterns_accept(spark):
    # Fields made up for the test, most of them malformed on purpose.
    fields = ["7", "0", "12", "007", "-5", "-0", "+5", " 7", "7 ", "4.0", "2147483647", "2147483648", "", "x", "1x", "٣", "7\n", None]
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    found = {r.f: r for r in df.select("f", is_plain_int("f").alias("plain"), is_digit("f").alias("digit"), F.col("f").rlike("^[0-9]+$").alias("digits")).collect()}
    assert {f for f, r in found.items() if r.plain} == {"7", "0", "12", "2147483647"}
    assert {f for f, r in found.items() if r.digit} == {"7", "0"}
    assert all(r.digits for r in found.values() if r.plain or r.digit)


def test_blank_lines(spark):
    texts = ["", " \t\r", "!", "a", " a", "!a", "\x01"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, True, False, False, False, False, False]


def test_fields_are_trimmed_only_where_their_first_test_fails(spark, lines):
    padded = ratings.ingest_movie_files(lines({"mv_1.txt": ["1:", "\x0b 07 ,\t4.5\r, 2005-01-02 ", "8,3,2005-01-03"]}))
    assert sorted((r.user_id, r.rating, str(r.rated_on)) for r in padded.collect()) == [(7, 4.5, "2005-01-02"), (8, 3.0, "2005-01-03")]
    assert "cast(trim(" not in padded.select("user_id", "rating")._jdf.queryExecution().optimizedPlan().toString().split("Filter")[0]

import datetime as dt

from pyspark.sql import functions as F

from viewtrail.functions.text import normal_query
from viewtrail.functions.times import add_months_keep_time, extract_embedded_time, parse_activity_time


def test_add_months_keeps_time_and_month_end(spark):
    cases = [
        (dt.datetime(2019, 2, 28, 12), dt.datetime(2020, 2, 29, 12)),
        (dt.datetime(2020, 2, 29, 10, 11, 12, 999000), dt.datetime(2021, 2, 28, 10, 11, 12)),
        (dt.datetime(2023, 2, 28, 10, 11, 12), dt.datetime(2024, 2, 29, 10, 11, 12)),
        (dt.datetime(2020, 1, 31, 1), dt.datetime(2021, 1, 31, 1)),
        (dt.datetime(2020, 4, 30, 23, 59, 59), dt.datetime(2021, 4, 30, 23, 59, 59)),
        (dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2021, 3, 8, 2, 30)),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "ts timestamp_ntz")
    got = [r[0] for r in df.select(add_months_keep_time("ts", 12)).collect()]
    assert got == [b for _, b in cases]


def test_activity_time_shapes(spark):
    vals = ["2020-05-14T09:00:00.123Z", "2020-05-14T09:00:00Z", "2020", "2020-05-14T09:00:00",
            "2020-05-14 09:00:00Z", "2020-02-30T09:00:00Z", "2020-05-14T09:00:00+00:00", ""]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_activity_time("s")).collect()]
    assert got == [dt.datetime(2020, 5, 14, 9, 0, 0, 123000), dt.datetime(2020, 5, 14, 9), None, None,
                   None, None, None, None]


def test_embedded_time(spark):
    vals = ["at 2020-05-14 09:05:00 UTC.", "at 2020-05-15T10:00:00.789Z.", "x2020-05-1610:00:00y",
            "at 2020-05-16   10:00:01", "no date", "2020-13-01 10:00:00", "2020-01-01 10:60:00",
            "at 2020-05-17\u00a010:00:02"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(extract_embedded_time("s")).collect()]
    assert got == [dt.datetime(2020, 5, 14, 9, 5), dt.datetime(2020, 5, 15, 10), dt.datetime(2020, 5, 16, 10),
                   dt.datetime(2020, 5, 16, 10, 0, 1), None, None, None, dt.datetime(2020, 5, 17, 10, 0, 2)]


def test_normal_query_ignores_case_and_spacing(spark):
    vals = ["  Make  Skapel\tGuide ", "make skapel guide", "MAKE SKAPEL GUIDE", "Ñuda　Élan"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(normal_query(F.col("s"))).collect()]
    assert got == ["make skapel guide"] * 3 + ["ñuda élan"]

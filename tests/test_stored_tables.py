import datetime as dt

import pytest

from helpers import raw_exports, rows
from viewtrail import schemas
from viewtrail.operators import history
from viewtrail.plans import jobs, store

DAY = dt.datetime(2021, 1, 1)


def element(n):
    return '{"title": "Watched v%d", "titleUrl": "u%d", "time": "2021-01-0%dT00:00:00Z"}' % (n, n, n)


def write_raw(spark, folder, watch, mode="overwrite"):
    raw = raw_exports(spark, watch=watch)
    for name in schemas.RAW_TABLES:
        getattr(raw, name).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_tables_without_rows_new_files_and_stopped_rebuilds(spark, scratch, monkeypatch):
    write_raw(spark, scratch, [(1, "acct", 0, element(1))])
    assert jobs.load_watch_history(spark, scratch).count() == 1
    assert jobs.load_comments(spark, scratch).count() == 0
    assert jobs.sql_on_tables(spark, scratch, "SELECT video_url FROM watch_history").first()[0] == "u1"
    assert jobs.sql_on_tables(spark, scratch).count() == 0

    spark.createDataFrame([(1, "acct", 1, element(2))], schemas.HISTORY_RECORDS) \
        .write.mode("append").parquet(f"{scratch}/watch_records.parquet")
    assert jobs.load_watch_history(spark, scratch).count() == 2

    def stop(df, path, name):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "write_table", stop)
    with pytest.raises(RuntimeError):
        jobs.ingest_exports(spark, scratch)
    assert jobs.load_watch_history(spark, scratch).count() == 2


def test_elements_must_be_one_whole_json_object(spark):
    # Deliberately broken elements, made up for the test.
    good = element(1)
    texts = {good: None, good + "\n": None, "": "bad_record", "  ": "bad_record", good + " x": "bad_record",
             good + "}": "bad_record", good + "]": "bad_record", good + "," + good: "bad_record",
             good.replace('"', "'"): "bad_record", "[1]": "bad_record", "null": "bad_record",
             good.replace("00Z", "00Z\\n"): "bad_timestamp", good.replace('"Watched v1"', "5"): None}
    df = spark.createDataFrame([(1, "a", i, t) for i, t in enumerate(texts)], schemas.HISTORY_RECORDS)
    assert rows(history.parse_watch_elements(df), "pos", "reason") == sorted(enumerate(texts.values()), key=repr)

"""The ingest over the copy of the tables with nulls, repeated rows and
repeated keys: every raw item is accounted for and keys are unique."""

import os

import pytest
from pyspark.sql import functions as F

from viewtrail.plans.ingest import ingest
from viewtrail.sources.raw import read_raw_exports


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd copy of the tables")
    raw = read_raw_exports(spark, path)
    return raw, ingest(raw, persist=False)


def test_items_add_up_and_keys_are_unique(odd):
    raw, res = odd
    for r in res.summary.collect():
        assert r["items"] == r["kept"] + r["rejected"] + r["filtered"]
    raw_watch = raw.watch_records.select("export_id", "pos").distinct().count()
    s = res.summary.where("table_name = 'watch_history'").agg(F.sum("items")).first()[0]
    assert s == raw_watch
    for df, key in ((res.watch_history, ["account_id", "video_url", "watch_ts"]),
                    (res.search_history, ["account_id", "search_url", "search_ts"]),
                    (res.comments, ["account_id", "comment_url"]),
                    (res.subscriptions, ["account_id", "channel_id"])):
        assert df.groupBy(*key).count().where("count > 1").count() == 0
    assert res.rejects.groupBy("table_name", "export_id", "pos").count().where("count > 1").count() == 0

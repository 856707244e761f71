from viewtrail.operators.quality import check_widths


def test_check_widths_flags_and_enforces(spark):
    df = spark.createDataFrame([("a" * 31, "ok", None), ("é" * 16, "x" * 5, None), ("fine", "x" * 5, "bad_record")],
                               "channel_name string, channel_id string, reason string")
    flagged = check_widths(df, {"channel_name": 30, "channel_id": 4})
    assert [r.warnings for r in flagged.collect()] == [
        ["too_long:channel_name"], ["too_long:channel_name", "too_long:channel_id"], ["too_long:channel_id"]]
    enforced = check_widths(df, {"channel_name": 30, "channel_id": 4}, enforce=True)
    assert [r.reason for r in enforced.collect()] == ["too_long:channel_name", "too_long:channel_name", "bad_record"]


def test_ingest_can_reject_over_wide_values(spark):
    from helpers import raw_exports, rows
    from viewtrail.plans.ingest import ingest

    csv = "Channel Id,Channel Url,Channel Title\nc1,c/1,short\nc2,c/2,A channel name of over thirty characters\n"
    raw = raw_exports(spark, subs=[(1, "acct", "s.csv", csv)])
    assert ingest(raw, persist=False).subscriptions.count() == 2
    strict = ingest(raw, persist=False, enforce_widths=True)
    assert rows(strict.subscriptions, "channel_id") == [("c1",)]
    assert rows(strict.rejects, "pos", "reason") == [(1, "too_long:channel_name")]

"""The released watches, against counts in plain Python."""

from collections import Counter, defaultdict

from viewtrail.plans import jobs
from viewtrail.plans.release import SHARED, research_release


def expected(rows, k):
    """Released values of every watch, by account."""
    accounts = {name: defaultdict(set) for name in SHARED}
    for r in rows:
        for name in SHARED:
            accounts[name][r[name]].add(r.account_id)
    own = defaultdict(Counter)
    for r in rows:
        kept = [r[name] if r[name] is not None and len(accounts[name][r[name]]) >= k else None for name in SHARED]
        own[r.account_id][(r.watch_ts.date(), *kept, r.length_s if kept[0] is not None else None)] += 1
    return own


def released(df):
    own = defaultdict(Counter)
    for r in df.collect():
        own[r.person][tuple(r)[1:]] += 1
    return own


def key(counter):
    return sorted(counter.items(), key=repr)


def test_values_of_few_accounts_are_left_out(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    watch = jobs.load_watch_history(spark, folder)
    rows = watch.collect()
    for k, df in ((5, jobs.research_release(spark, folder)), (2, research_release(watch, k=2))):
        got, want = released(df), expected(rows, k)
        assert sorted(map(key, got.values()), key=repr) == sorted(map(key, want.values()), key=repr)
        assert not set(got) & set(want)


def test_codes_depend_on_the_secret(spark):
    watch = spark.sql("SELECT 'a' account_id, 't' title, 'v' video_url, 'n' channel_name, null channel_url,"
                      " timestamp_ntz'2020-01-01 10:00:00' watch_ts, 5L length_s")

    def code(**secret):
        return research_release(watch, **secret).first().person

    assert code(secret="s") == code(secret="s") != code(secret="t")
    assert code() != code()
    assert research_release(watch.limit(0)).count() == 0

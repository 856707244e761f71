"""Refined searches, completed watches, title words, the event study and the
recommendations, against plain Python."""

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from viewtrail.plans import interests, jobs

CUTOFF = dt.datetime(2020, 5, 15)
WATCH = "account_id string, title string, video_url string, channel_name string, channel_url string, watch_ts timestamp_ntz, length_s long"


def key(value):
    return (value is None, (value or "").encode())


def chains(rows, gap=dt.timedelta(minutes=5)):
    """A loop over each account's searches in order."""
    forms = {}
    for account, query, ts, url in rows:
        form = re.sub(r"\s+", " ", query.lower()).strip()
        if form:
            old = forms.get((account, ts, url))
            forms[account, ts, url] = min(old, form, key=str.encode) if old else form
    out, run = [], []

    def close():
        if run and len(run[-1][3]) > len(run[0][3]):
            queries = [r[3] for i, r in enumerate(run) if i == 0 or r[3] != run[i - 1][3]]
            out.append((run[0][0], run[0][1], run[0][2], run[-1][1], len(run), tuple(queries)))

    for account, ts, url in sorted(forms, key=lambda r: (r[0], r[1], r[2].encode())):
        form = forms[account, ts, url]
        if not (run and run[-1][0] == account and ts - run[-1][1] <= gap and form.startswith(run[-1][3])):
            close()
            run = []
        run.append((account, ts, url, form))
    close()
    return sorted(out)


def test_chains_equal_a_loop(spark, data_dir):
    rng = np.random.default_rng(2)
    start = dt.datetime(2020, 2, 28, 23, 50)
    texts = ["ca", "Cat", "cat ", " cat  food", "CAT FOOD dry", "dog", "É", "éa", "  ", "cat food dry bowl"]
    rows = [(f"a{rng.integers(4)}", texts[rng.integers(len(texts))], start + dt.timedelta(seconds=int(rng.integers(200)) * 60), f"u{rng.integers(3)}")
            for _ in range(900)]
    rows += rows[:50] + [("night", "a", start, "u"), ("night", "ab", start + dt.timedelta(minutes=5), "u"),
                         ("night", "abc", start + dt.timedelta(minutes=10), "u"), ("night", "abcd", start + dt.timedelta(minutes=14), "v"),
                         ("night", "abcde", start + dt.timedelta(minutes=20), "v")]
    df = spark.createDataFrame(rows, "account_id string, search_query string, search_ts timestamp_ntz, search_url string")

    def listed(found):
        return sorted((*tuple(r)[:5], tuple(r.queries)) for r in found.collect())

    assert listed(interests.search_refinement_chains(df)) == chains(rows)
    folder = f"{data_dir}/sf0.001"
    synced = interests.synced_searches(spark.read.parquet(f"{folder}/search_sync_records.parquet"))
    rows = [tuple(r) for r in jobs.load_search_history(spark, folder).unionByName(synced).collect()]
    got = listed(jobs.search_refinement_chains(spark, folder))
    assert got and got == chains(rows)


@pytest.fixture(scope="module")
def watches(spark):
    """Made-up watches with odd titles and missing fields."""
    rng = np.random.default_rng(7)
    titles = [None, "The cat, THE Cat", "Été 2020 été", "漢字 かな", "éa_b", "!!!", "Straße ３"]
    channels = [(None, None), ("One", "c/1"), (None, "c/1"), ("Two", "c/2"), ("Only a name", None)]
    rows = []
    for i in range(1500):
        name, url = channels[rng.integers(5)]
        rows.append((f"a{rng.integers(12)}", titles[rng.integers(7)], f"v{min(rng.integers(60), 20)}", name, url,
                     CUTOFF + dt.timedelta(hours=int(rng.integers(-1500, 1200)) * 3), None))
    rows += [("late", "x", "v1", None, None, CUTOFF + dt.timedelta(days=d), 5) for d in (-14, -13, 0, 7, 7.5, 21)]
    rows += [("once", "x", "alone", None, None, CUTOFF, 5), ("after", "x", "v1", None, None, CUTOFF + dt.timedelta(days=1), 5)]
    return rows, spark.createDataFrame(rows, WATCH)


def test_completed_watches(watches):
    rows, df = watches
    titles, channels = defaultdict(Counter), defaultdict(Counter)
    for _, title, video, name, url, _, _ in rows:
        titles[video].update([title] if title is not None else [])
        channels[video].update([(url, name)] if url is not None else [])
    want = []
    for account, title, video, name, url, ts, length in rows:
        if title is None and titles[video]:
            title = min(titles[video].items(), key=lambda r: (-r[1], key(r[0])))[0]
        if url is None and name is None and channels[video]:
            url, name = min(channels[video].items(), key=lambda r: (-r[1], key(r[0][0]), key(r[0][1])))[0]
        want.append((account, title, video, name, url, ts, length))
    done = interests.completed_watch_history(df)
    assert Counter(tuple(r) for r in done.collect()) == Counter(want)
    assert Counter(tuple(r) for r in interests.completed_watch_history(done).collect()) == Counter(want)


def words_of(title):
    runs = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in title)
    return {w.lower() for w in runs.split()}


def test_title_words(spark, watches):
    rows, df = watches
    counts, totals = defaultdict(lambda: [0, 0]), [0, 0]
    for _, title, _, _, _, ts, _ in rows:
        if title is not None:
            totals[ts > CUTOFF] += 1
            for word in words_of(title):
                counts[word][ts > CUTOFF] += 1
    got = {r.word: tuple(r)[1:] for r in interests.title_word_shift(df).collect()}
    assert got.keys() == counts.keys()
    for word, (before, after) in counts.items():
        shares = before / totals[0], after / totals[1]
        assert got[word] == (before, after, *map(pytest.approx, shares), pytest.approx(shares[1] / shares[0]) if before else None)
    early = interests.title_word_shift(df.where("watch_ts <= '2020-05-15'")).first()
    assert early.share_after is None and early.lift is None


def test_event_study(watches):
    rows, df = watches
    by_account, week = defaultdict(list), dt.timedelta(days=7)
    for account, *_, ts, _ in rows:
        by_account[account].append(ts)
    index = defaultdict(list)
    for own in by_account.values():
        observed = [k for k in range(-60, 60) if min(own) <= CUTOFF + k * week and max(own) >= CUTOFF + (k + 1) * week]
        counts = {k: sum(CUTOFF + k * week < ts <= CUTOFF + (k + 1) * week for ts in own) for k in observed}
        earlier = [n for k, n in counts.items() if k < 0]
        if sum(earlier):
            for k, n in counts.items():
                index[k].append(n / (sum(earlier) / len(earlier)))
    got = {r.week: (r.accounts, r.mean_index) for r in interests.cutoff_event_study(df).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in index.items()}


def test_recommendations_find_held_out_channels(spark, monkeypatch):
    """Made-up accounts of six tastes; popular channels are watched by all."""
    rng = np.random.default_rng(1)
    seen, held_out = set(), {}
    for a in range(240):
        own = {f"taste{a % 6}-{c:02}" for c in rng.choice(25, 9, replace=False)} | {f"popular-{c}" for c in rng.choice(12, 5, replace=False)}
        held_out[f"a{a}"] = sorted(c for c in own if c.startswith("taste"))[rng.integers(9)]
        seen |= {(f"a{a}", c) for c in own - {held_out[f"a{a}"]}}
    watch = spark.createDataFrame([(a, c, c) for a, c in seen] * 2, "account_id string, channel_url string, channel_name string")
    subscriptions = spark.createDataFrame([("a0", "taste0-99"), ("a0", None)], "account_id string, channel_url string")
    monkeypatch.setattr("viewtrail.operators.recommend.PART_ITEMS", 60)
    rows = interests.channel_recommendations(watch, subscriptions).collect()
    assert not {(r.account_id, r.channel_url) for r in rows} & (seen | {("a0", "taste0-99")})
    assert Counter(r.account_id for r in rows) == {a: 10 for a in held_out}
    hits = sum(held_out[r.account_id] == r.channel_url for r in rows)
    popular = [c for c, _ in Counter(c for _, c in seen).most_common()]
    by_popularity = sum(c in [p for p in popular if (a, p) not in seen][:10] for a, c in held_out.items())
    assert hits > 2 * by_popularity and hits > 80
    assert interests.channel_recommendations(watch.limit(0), subscriptions.limit(0)).count() == 0

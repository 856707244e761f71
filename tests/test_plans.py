"""Shape of the physical plans: no pair enumeration, no Python outside the
HTML step, filters and column pruning reaching the scans."""

from viewtrail.plans import analytics, jobs, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_after_search_has_no_pair_join(spark, data_dir):
    t = jobs.tables(spark, f"{data_dir}/sf0.001")
    plan = plan_text(reports.watches_after_search(t["search_history"], t["watch_history"]))
    for bad in ("NestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_reports_run_without_python(spark, data_dir):
    t = jobs.tables(spark, f"{data_dir}/sf0.001")
    for name, df in reports.all_reports(t).items():
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_watch_range_prunes_and_pushes_down(spark, data_dir):
    df = jobs.watches_in_range(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_year" in plan
    assert "PushedFilters: [IsNotNull(watch_ts), GreaterThanOrEqual(watch_ts" in plan


def test_report_scans_read_only_needed_columns(spark, data_dir):
    t = jobs.tables(spark, f"{data_dir}/sf0.001")
    plan = plan_text(reports.top_titles(t["watch_history"]))
    assert "ReadSchema: struct<account_id:string,title:string>" in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    t = jobs.tables(spark, f"{data_dir}/sf0.001")
    df = reports.top_titles(t["watch_history"])
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_sessions_window_is_per_account_day(spark, data_dir):
    t = jobs.tables(spark, f"{data_dir}/sf0.001")
    plan = plan_text(analytics.watch_sessions(t["watch_history"]))
    assert "hashpartitioning(account_id" in plan
    assert "hashpartitioning(account_id#" in plan and "_day" in plan


def test_read_tables_with_a_time_range(spark, data_dir):
    from viewtrail.plans.store import stored_folder
    from viewtrail.sources.tables import read_tables

    sf = f"{data_dir}/sf0.001"
    jobs.tables(spark, sf)
    t = read_tables(spark, stored_folder(spark, sf), "2020-03-01 00:00:00", "2020-07-01 00:00:00")
    w = t["watch_history"]
    plan = plan_text(w)
    assert "PartitionFilters: [isnotnull(event_year" in plan
    assert w.where("watch_ts < '2020-03-01' OR watch_ts >= '2020-07-01'").count() == 0
    assert w.count() == jobs.watches_in_range(spark, sf).count()

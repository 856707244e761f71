import os

from viewtrail.plans import jobs, store
from viewtrail.plans.ingest import TABLES
from viewtrail.session import path_exists


def test_jobs_ingest_only_the_tables_they_need(spark, data_dir, scratch):
    raw = f"{scratch}/raw"
    os.symlink(os.path.join(data_dir, "sf0.001"), raw)
    root = store.default_root(spark, raw)

    def rows(names):
        return {name: sorted(map(str, df.collect())) for name, df in store.stored_tables(spark, raw, names=names).items()}

    assert jobs.recent_searches(spark, raw).columns == ["account_id", "search_query", "search_count"]
    assert [name for name in TABLES if path_exists(spark, f"{root}/apart/{name}")] == ["search_history"]
    assert not path_exists(spark, f"{root}/_manifest")
    apart = rows(TABLES[:2]) | rows(TABLES[2:])
    complete = store.ingest_and_store(spark, raw)
    assert apart == {name: sorted(map(str, complete[name].collect())) for name in TABLES}
    # Erased accounts must not stay in tables that are stored apart.
    account = complete["search_history"].first().account_id
    store.erase_accounts(spark, root, [account])
    for name in TABLES:
        copies = store.TableCopies(spark, f"{root}/apart/{name}")
        left = store.read_table(spark, f"{copies.current()}/{name}", name)
        assert sorted(map(str, left.collect())) == [r for r in apart[name] if f"account_id='{account}'" not in r]
        assert not spark.read.schema("account_id string").parquet(f"{copies.spare()}/{name}").count()

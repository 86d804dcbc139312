"""Physical plans: pruning, pushdown, broadcast, no Python in the flagship query."""

from skylag.operators.aliases import canonicalize_id
from skylag.plans import store_reports
from skylag.sources.tables import read_table


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_latency_query_prunes_days_and_stays_in_the_jvm(spark, small_tables):
    plan = plan_text(store_reports.weekly_latency(spark, small_tables))
    assert "PartitionFilters: [isnotnull(start_date" in plan
    assert "PushedFilters:" in plan and "In(instrument" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_range_scan_reads_only_the_touched_days(spark, small_tables):
    df = store_reports.day_range_rows(spark, small_tables)
    plan = plan_text(df)
    assert "PartitionFilters" in plan and "2026-03-12" in plan and "2026-03-14" in plan


def test_alias_lookup_is_broadcast(spark, small_tables):
    df = canonicalize_id(read_table(spark, small_tables, "latency_store"),
                         read_table(spark, small_tables, "sat_aliases"))
    assert "BroadcastHashJoin" in plan_text(df) or "BroadcastExchange" in plan_text(df)


def test_empty_range_gives_an_empty_typed_result(spark, small_tables):
    from skylag.operators.query import latency_query
    store = store_reports.observation_store(spark, small_tables)
    out = latency_query(store, "2030-01-01", "2030-01-02")
    assert out.count() == 0 and out.columns[-1] == "latency"


def test_dropping_copies_of_notices_shuffles_no_bodies(spark, small_tables):
    from skylag.plans.feeds import first_deliveries
    plan = plan_text(first_deliveries(spark, small_tables))
    # Bodies are read once, before anything is shuffled.
    assert "Exchange" in plan and "seq#" in plan and "body#" not in plan and "payload#" not in plan

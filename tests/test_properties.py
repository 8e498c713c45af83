"""Properties: results do not depend on input order or partitioning, and an
older snapshot or an identity rate changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpacer.config import Config
from adpacer.plans.pipeline import DailyTables
from adpacer.sources.tables import Tables
from helpers import data_root
from frames import assert_same_rows, spark_frame

AS_OF = dt.date(2026, 7, 1)
FAMILIES = ["accounts", "campaigns", "budgets", "budget_settings", "campaign_settings", "campaign_stats",
            "campaign_metrics", "strategies", "accessible_strategies", "recommendations", "fx_rates"]


def daily(spark, overrides=None):
    return DailyTables(Tables(spark, data_root("sf0.01"), overrides), Config(as_of=AS_OF))


@pytest.mark.parametrize("parts", [1, 13])
def test_partitioning_and_order_do_not_matter(spark, parts):
    raw = Tables(spark, data_root("sf0.01"))
    shuffled = {n: raw[n].repartition(parts).orderBy(F.rand(seed=parts)) for n in FAMILIES}
    base, moved = daily(spark), daily(spark, shuffled)
    for name in ("rolling_metrics", "auction_metrics", "latest_campaigns", "report_rows", "recommendation_ranking",
                 "campaign_bidding_targets"):
        assert_same_rows(spark_frame(getattr(moved, name)), spark_frame(getattr(base, name)), name)


def test_older_snapshot_changes_nothing(spark):
    raw = Tables(spark, data_root("sf0.01"))
    older = {}
    for name in ("accounts", "campaigns", "budgets", "budget_settings", "campaign_settings"):
        df = raw[name]
        stale = df.withColumn("load_date", F.date_sub("load_date", 400))
        for c, t in df.dtypes:
            if t == "string" and c != "source_suffix" and not c.endswith(("_budget", "_strategy")):
                stale = stale.withColumn(c, F.concat(F.col(c), F.lit(" (old)")))
        older[name] = df.unionByName(stale)
    base, with_old = daily(spark), daily(spark, older)
    for name in ("latest_accounts", "latest_campaigns", "latest_budgets", "latest_budget_periods", "report_rows"):
        assert_same_rows(spark_frame(getattr(with_old, name)), spark_frame(getattr(base, name)), name)


def test_identity_rates_leave_amounts_unchanged(spark):
    accounts = Tables(spark, data_root("sf0.01"))["accounts"]
    ones = (accounts.select(F.col("customer_currency_code").alias("base_currency")).where("base_currency is not null")
            .distinct().select(F.lit(AS_OF).alias("date"), "base_currency", F.lit("EUR").alias("target_currency"),
                               F.lit(1.0).alias("rate")))
    t = daily(spark, {"fx_rates": ones})
    from adpacer.plans.measures import target_currency_amounts

    rows = target_currency_amounts(t.report_base).join(t.recommended_budgets, "recommendation_id").collect()
    assert rows
    for r in rows:
        if r.currency_code is not None:
            assert r.rate == 1.0
            assert (r.current_budget_eur, r.new_budget_eur) == (r.current_budget, r.new_budget)


@pytest.fixture
def no_auto_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_shuffle_fallback_gives_the_same_results(spark, no_auto_broadcast):
    """With a zero bound (and Spark's own thresholds off) checked joins shuffle."""
    from adpacer.plans.report import recommendation_report

    root = data_root("sf0.01")
    broadcast = DailyTables(Tables(spark, root), Config(as_of=AS_OF))
    expected = {n: spark_frame(getattr(broadcast, n)) for n in
                ("rolling_metrics", "auction_metrics", "report_rows", "campaign_efficiency")}
    expected["report"] = spark_frame(recommendation_report(broadcast))
    shuffled = DailyTables(Tables(spark, root), Config(as_of=AS_OF, broadcast_row_limit=0))
    plan = shuffled.rolling_metrics._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan and "SortMergeJoin" in plan
    for name in ("rolling_metrics", "auction_metrics", "report_rows", "campaign_efficiency"):
        assert_same_rows(spark_frame(getattr(shuffled, name)), expected[name], name)
    assert_same_rows(spark_frame(recommendation_report(shuffled)), expected["report"], "report")


def test_rollup_filters_select_managers_and_accounts(spark):
    from adpacer.plans.reports import account_rollup

    t = daily(spark)
    full = {r.account_id: r for r in account_rollup(t.report_base, t.rolling_metrics).collect()}
    shards = t.tables["accounts"]
    members = {}
    for r in shards.select("source_suffix", "customer_id").distinct().collect():
        members.setdefault(r.source_suffix, set()).add(r.customer_id)
    shared = next(a for m in members for n in members if m < n for a in members[m] & members[n] & set(full))
    for one in [m for m in members if shared in members[m]]:
        by_manager = account_rollup(t.report_base, t.rolling_metrics, managers=[one], shards=shards).collect()
        assert {r.account_id for r in by_manager} == members[one] & set(full)
    assert all(r == full[r.account_id] for r in by_manager)
    some = sorted(full)[:3]
    assert sorted(r.account_id for r in account_rollup(t.report_base, t.rolling_metrics, accounts=some).collect()) == some

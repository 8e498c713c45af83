"""The full report on a hand-computed example, its schema, and its plan."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os

import pytest

from adpacer import schemas
from adpacer.config import Config
from adpacer.plans.pipeline import DailyTables
from adpacer.plans.report import recommendation_report
from adpacer.sources.tables import Tables
from helpers import data_root

D = dt.date
AS_OF = D(2001, 7, 1)
ACC, CAMP, BUDGET = 1000000001, 11, 5
SHARD = "4000000001"


def _token(text: str) -> str:
    return base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")


def _write(spark, root, name, rows):
    schema = schemas.TABLES[name]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def _impact(base, potential):
    keys = ("costMicros", "conversions", "conversionsValue")
    return json.dumps({"baseMetrics": dict(zip(keys, base)), "potentialMetrics": dict(zip(keys, potential))})


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("example"))
    day = lambda m, d: D(2001, m, d)
    _write(spark, root, "accounts", [(ACC, "Example account", "GBP", SHARD, day(6, 30))])
    _write(spark, root, "fx_rates", [(day(6, 29), "GBP", "EUR", 0.8), (day(6, 30), "GBP", "EUR", 0.5),
                                     (day(6, 30), "EUR", "EUR", 1.0)])
    _write(spark, root, "campaigns", [
        (ACC, CAMP, "Campaign eleven", "SEARCH", None, "MAXIMIZE_CONVERSIONS",
         f"customers/{ACC}/campaignBudgets/{BUDGET}", None, SHARD, day(6, 30)),
        (ACC, CAMP, "Old name", "SEARCH", None, "MAXIMIZE_CONVERSIONS",
         f"customers/{ACC}/campaignBudgets/{BUDGET}", None, SHARD, day(6, 28))])
    _write(spark, root, "budgets", [(ACC, BUDGET, "Budget five", 40_000_000, None, "STANDARD", False, SHARD, day(6, 30))])
    _write(spark, root, "budget_settings", [(BUDGET, "DAILY", SHARD, day(6, 30))])
    _write(spark, root, "campaign_settings", [(CAMP, "true", "[]", SHARD, day(6, 30))])
    stats = [(6, 29, 30, 3, 120, 3000), (6, 24, 20, 1, 40, 1000), (6, 1, 10, 1, 20, 1000),
             (5, 25, 40, 2, 80, 2000), (5, 24, 99, 9, 99, 9000)]
    _write(spark, root, "campaign_stats", [
        (ACC, CAMP, day(m, d), "DESKTOP", "SEARCH", cost * 1_000_000, float(conv), float(val), impr, SHARD,
         day(m, d) + dt.timedelta(days=1)) for m, d, cost, conv, val, impr in stats])
    _write(spark, root, "campaign_metrics", [
        (day(6, 20), CAMP, None, None, 10_000_000, None, None, None, None, None, None, SHARD, day(6, 21)),
        (day(6, 29), CAMP, 0, 0.0, 0, 0.0, None, None, None, None, None, SHARD, day(6, 30))])
    _write(spark, root, "strategies", [])
    name_a = f"customers/{ACC}/recommendations/{_token(f'{ACC}-700001')}"
    name_b = f"customers/{ACC}/recommendations/{_token(f'{ACC}-700002')}"
    rec = [None] * 13
    a = list(rec)
    a[:5] = [name_a, "CAMPAIGN_BUDGET", f"customers/{ACC}/campaigns/{CAMP}", None,
             _impact(("280000000", 14, 560), ("420000000", 20, 630))]
    a[5] = json.dumps({"currentBudgetAmountMicros": "40000000", "recommendedBudgetAmountMicros": "60000000"})
    a[11:] = [SHARD, day(6, 28)]
    b = list(rec)
    b[:5] = [name_b, "RAISE_TARGET_CPA", f"customers/{ACC}/campaigns/{CAMP}", None,
             json.dumps({"baseMetrics": {"costMicros": 280000000}, "potentialMetrics": {"costMicros": "350000000"}})]
    b[9] = json.dumps({"recommendedTargetMultiplier": 1.25})
    b[11:] = [SHARD, day(6, 30)]
    _write(spark, root, "recommendations", [tuple(a), tuple(b)])
    report = recommendation_report(DailyTables(Tables(spark, root), Config(as_of=AS_OF)))
    rows = {r["recommendationType"]: r.asDict() for r in report.collect()}
    return report, rows


def test_worked_example_values(example):
    _, rows = example
    a, b = rows["CAMPAIGN_BUDGET"], rows["RAISE_TARGET_CPA"]
    expect_both = {
        "campaignStatsYesterdayCost": 30, "campaignStats7DaysCost": 50, "campaign30DaysCost": 60,
        "campaignCustomRangeCost": 70, "campaign30DaysRoas": 3, "campaign30DaysCpa": 12,
        "campaign30DaysAvgCpm": 12, "campaignCustomRangeRoas": 2, "campaignCustomRangeCpa": 17.5,
        "campaignCustomRangeAvgCpm": 17.5, "campaignBiddingTargetCpa": 10, "targetCpaDelta": 2,
        "campaignPercentageOfBudgetUsedYesterday": 0.75, "dailyBudget30Days": 1200, "dailyBudgetDelta": 1140,
        "recommendationCurrentBudgetAmount": 40,
    }
    for key, value in expect_both.items():
        assert a[key] == pytest.approx(value), key
        assert b[key] == pytest.approx(value), key
    assert (a["recommendationNumber"], b["recommendationNumber"]) == (2, 1)
    assert (a["recommendationNewBudgetAmount"], a["recommendationNewBudgetAmountGlobal"]) == pytest.approx((60, 120))
    assert (b["recommendationNewBudgetAmount"], b["recommendationNewBudgetAmountGlobal"]) == pytest.approx((50, 100))
    assert a["recommendationNewTargetCpa"] is None and b["recommendationNewTargetCpa"] == pytest.approx(12.5)
    assert (a["weeklyCostIncrease"], a["weeklyCostIncreaseGlobal"], a["newWeeklyConversions"]) == pytest.approx((140, 280, 6))
    assert (b["weeklyCostIncrease"], b["weeklyCostIncreaseGlobal"]) == pytest.approx((70, 140))
    assert b["newWeeklyConversions"] is None
    assert (a["recommendationCpaDelta"], a["recommendationRoasDelta"]) == pytest.approx((-1, 0.5))
    assert b["recommendationCpaDelta"] is None and b["recommendationRoasDelta"] is None
    assert a["campaignCalculated30DaysPotentialConversionValue"] == pytest.approx(3085.714286)
    assert a["campaignCalculatedCustomRangePotentialConversionValue"] == pytest.approx(3000)
    assert a["campaignName"] == "Campaign eleven" and a["currencyCodeGlobal"] == "EUR"
    assert a["recommendationsDetailsUrl"] == "https://ads.example.test/recommendations?ocid=700001&opp=100"
    assert a["campaignCustomRangeStartDate"] == D(2001, 5, 25) and a["campaignCustomRangeEndDate"] == D(2001, 6, 24)


def test_report_has_104_columns_in_order(example):
    report, _ = example
    cols = report.columns
    assert len(cols) == 104 and len(set(cols)) == 104
    assert cols[:5] == ["recommendationNumber", "mccId", "accountId", "accountName", "timestamp"]
    assert cols[-1] == "moveBudgetSourceBudgetAmount"
    types = dict(report.dtypes)
    assert types["campaign30DaysUniqueUsers"] == "bigint" and types["timestamp"] == "timestamp"


def test_report_plan_stays_in_the_jvm(example):
    report, _ = example
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_recommendation_scan_prunes_loads_and_columns(spark, example, tmp_path):
    from adpacer.operators.recommendations import eligible_recommendations

    root = str(tmp_path)
    recs = spark.createDataFrame([("customers/1/recommendations/x", "CAMPAIGN_BUDGET", "customers/1/campaigns/2",
                                   None, None, None, None, None, None, None, None, SHARD, D(2001, 6, 30))],
                                 schemas.RECOMMENDATIONS)
    recs.write.partitionBy("source_suffix", "load_date").parquet(os.path.join(root, "recommendations"))
    df = eligible_recommendations(Tables(spark, root)["recommendations"], Config(as_of=AS_OF)).select(
        "recommendation_id", "campaign_segment")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_date" in plan
    assert "recommendation_impact" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert df.count() == 1


def test_opt_in_fixes_change_only_their_columns(spark):
    from adpacer.operators.metrics import rolling_metrics_deduped

    root = data_root("sf0.01")
    base = DailyTables(Tables(spark, root), Config(as_of=D(2026, 7, 1)))
    fixed = DailyTables(Tables(spark, root), Config(as_of=D(2026, 7, 1), dedupe_shards=True, exact_setting_match=True))
    cols = ["customer_id", "campaign_id", "cost_30d", "conversions_30d", "value_30d", "impressions_30d"]
    deduped = {(r[0], r[1]): r[2:] for r in
               rolling_metrics_deduped(Tables(spark, root)["campaign_stats"], fixed.cfg).select(*cols).collect()}
    rolled = {(r[0], r[1]): r[2:] for r in fixed.rolling_metrics.select(*cols).collect()}
    assert deduped and set(deduped) <= set(rolled)
    for key, values in deduped.items():
        assert [v or 0 for v in rolled[key]] == pytest.approx([v or 0 for v in values]), key
    flags_exact = fixed.latest_campaign_settings.select("campaign_id", "url_expansion_enabled",
                                                        "text_customization_enabled")
    from adpacer.operators.dimensions import automation_flags_exact

    assert flags_exact.exceptAll(automation_flags_exact(Tables(spark, root)["campaign_settings"])).count() == 0
    assert base.report_rows.count() == fixed.report_rows.count()

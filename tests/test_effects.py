"""Worked examples: budget changes with their effects, reporting delay, budget levels and daily rates."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from adpacer import schemas
from adpacer.config import Config
from adpacer.plans.budget_changes import budget_change_effects, budget_changes, campaign_effects
from adpacer.plans.budget_options import budget_options
from adpacer.plans.currencies import rates_by_day
from adpacer.plans.reporting_delay import reporting_delay

AS_OF = dt.date(2026, 7, 1)
CFG = Config(as_of=AS_OF)


def day(n: int) -> dt.date:
    """The day ``n`` days before the run day."""
    return AS_OF - dt.timedelta(days=n)


def rows(spark, name: str, values: list[dict]):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)


def fact(n: int, cost: int, loaded: int, **more) -> dict:
    return {"customer_id": 1, "campaign_id": 5, "segments_date": day(n), "segments_device": "MOBILE", "segments_ad_network_type": "SEARCH",
            "metrics_cost_micros": cost * 1_000_000, "metrics_conversions": 1.0, "source_suffix": "a", "load_date": day(loaded)} | more


def test_a_budget_that_changes_back_gives_two_changes_with_their_own_weeks(spark):
    amounts = [(20, 10), (19, None), (18, 20), (17, 20), (3, 10)]
    budgets = rows(spark, "budgets", [
        {"customer_id": 1, "campaign_budget_id": 9, "campaign_budget_amount_micros": a and a * 1_000_000, "source_suffix": "a",
         "load_date": day(n)} for n, a in amounts])
    changes = budget_changes(budgets, CFG)
    campaigns = spark.createDataFrame([(1, 5, 9)], "customer_id long, campaign_id long, budget_id long")
    # Day 19 lies between the two amounts, so only the second change's earlier week has it.
    stats = rows(spark, "campaign_stats", [fact(21, 7, 20), fact(19, 1000, 18), fact(18, 14, 17), fact(12, 7, 11), fact(11, 1000, 10),
                                           fact(2, 6, 1), fact(0, 1000, 0)])
    found = budget_change_effects(changes, campaign_effects(changes, campaigns, stats, CFG), CFG).orderBy("changed_on").collect()
    assert [(r.changed_on, r.old_amount, r.new_amount, r.after_days) for r in found] == [(day(18), 10, 20, 7), (day(3), 20, 10, 3)]
    assert [(r.cost_before, r.cost_after) for r in found] == [(1.0, 3.0), (pytest.approx(1021 / 7), 2.0)]


def test_shares_known_after_some_days(spark):
    # Half of day 10's cost is known after a day, all of it two days later.
    stats = rows(spark, "campaign_stats", [fact(10, 50, 9), fact(10, 100, 7), fact(1, 900, 0), fact(5, 3, 4, customer_id=None, source_suffix=None)])
    shares = {(r.customer_id, r.days_after): r.cost_share for r in reporting_delay(stats, CFG).collect()}
    assert len(shares) == 58
    assert [shares[1, n] for n in (1, 2, 3, 29)] == [0.5, 0.5, 1.0, 1.0]


def test_budget_levels_are_ordered_and_compared_with_the_level_below(spark):
    def option(amount, cost, clicks):
        return {"budgetAmountMicros": amount, "impact": {"potentialMetrics": {"costMicros": cost, "clicks": clicks}}}

    offered = {"budgetOptions": [option("30000000", "9000000", 5), option("20000000", 8_000_000, "6"), option("soon", 1, 1), "odd"]}
    recs = rows(spark, "recommendations", [
        {"recommendation_impact": json.dumps({"baseMetrics": {"costMicros": "5000000", "clicks": 3}}),
         "recommendation_campaign_budget_recommendation": '{"budgetOptions": []}',
         "recommendation_forecasting_campaign_budget_recommendation": json.dumps(offered)},
        {"recommendation_campaign_budget_recommendation": '{"budgetOptions": [{}'}])
    found = budget_options(recs.selectExpr("*", "'r' AS recommendation_id", "'5' AS campaign_segment")).collect()
    assert [(r.level, r.daily_budget, r.weekly_cost, r.cost_per_extra_click) for r in found] == [(1, 20, 8, 1.0), (2, 30, 9, None)]


def test_a_day_without_a_rate_takes_the_newest_earlier_one(spark):
    rates = rows(spark, "fx_rates", [{"date": day(n), "base_currency": "CHF", "target_currency": t, "rate": r}
                                     for n, t, r in ((9, "EUR", 0.9), (6, "EUR", 0.8), (8, "USD", 5.0), (0, "EUR", 0.7))])
    found = {r.segments_date: r.rate for r in rates_by_day(rates, day(5), CFG).collect()}
    assert found == {day(9): 0.9, day(8): 0.9, day(7): 0.9, day(6): 0.8, day(5): 0.8}

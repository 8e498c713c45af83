"""Window rules of the rolling and auction metrics on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from adpacer import schemas
from adpacer.config import Config
from adpacer.operators import metrics as met
from adpacer.operators.restatement import counted_facts

AS_OF = dt.date(2001, 7, 1)
CFG = Config(as_of=AS_OF)


def day(offset: int) -> dt.date:
    return AS_OF - dt.timedelta(days=offset)


def stats(spark, rows):
    """rows: (account, campaign, days back, cost in units, conversions, shard)."""
    data = [(a, c, day(back), "PC", "SEARCH", int(cost * 1_000_000), conv, 1.0, 100, shard, day(back) + dt.timedelta(days=1))
            for a, c, back, cost, conv, shard in rows]
    return spark.createDataFrame(data, schemas.CAMPAIGN_STATS)


def rolling(spark, rows):
    facts = counted_facts(stats(spark, rows))
    out = met.rolling_metrics(facts, met.last_reporting_dates(facts, CFG), CFG)
    return {(r.customer_id, r.campaign_id): r.asDict() for r in out.collect()}


def test_trailing_windows_have_no_upper_bound(spark):
    got = rolling(spark, [(1, 10, 0, 5.0, 1.0, "A"), (1, 10, -3, 7.0, 1.0, "A"), (1, 10, 7, 2.0, 1.0, "A"),
                          (1, 10, 8, 100.0, 1.0, "A")])[(1, 10)]
    assert got["cost_7d"] == pytest.approx(14.0)
    assert got["cost_30d"] == pytest.approx(114.0)
    assert got["custom_cost"] == pytest.approx(102.0)


def test_yesterday_is_the_accounts_last_day_however_old(spark):
    got = rolling(spark, [(1, 10, 50, 3.0, 1.0, "A"), (1, 11, 60, 4.0, 1.0, "A"), (2, 20, 1, 9.0, 1.0, "A"),
                          (1, 10, 0, 8.0, 1.0, "A")])
    assert got[(1, 10)]["yesterday_cost"] == pytest.approx(3.0)
    assert got[(1, 11)]["yesterday_cost"] == 0
    assert got[(2, 20)]["yesterday_cost"] == pytest.approx(9.0)


def test_rows_outside_a_window_add_zero_and_null_only_sums_stay_null(spark):
    got = rolling(spark, [(1, 10, 90, 1.0, None, "A"), (2, 20, 3, 1.0, None, "A"), (3, 30, 150, 1.0, 1.0, "A")])
    assert got[(1, 10)]["conversions_30d"] == 0 and got[(1, 10)]["cost_30d"] == 0
    assert got[(2, 20)]["conversions_30d"] is None
    assert (3, 30) not in got


def test_two_shards_count_twice_unless_deduplicated(spark):
    rows = [(1, 10, 2, 5.0, 1.0, "A"), (1, 10, 2, 5.0, 1.0, "B")]
    assert rolling(spark, rows)[(1, 10)]["cost_30d"] == pytest.approx(10.0)
    once = met.rolling_metrics_deduped(stats(spark, rows), CFG).collect()
    assert [(r.customer_id, r.campaign_id, r.cost_30d) for r in once] == [(1, 10, 5.0)]


def test_zero_shares_count_and_zero_targets_do_not(spark):
    data = [(day(1), 10, None, None, None, None, 0, 0.0, 0.0, 0.5, 3, "A", day(0)),
            (day(2), 10, None, None, None, None, 8_000_000, 2.0, 0.6, None, 4, "A", day(0)),
            (day(35), 10, 5_000_000, None, None, None, None, None, 0.9, 0.9, 100, "A", day(34))]
    metrics = counted_facts(spark.createDataFrame(data, schemas.CAMPAIGN_METRICS))
    targets = met.latest_campaign_targets(metrics)
    row = met.auction_metrics(metrics, targets, CFG).collect()[0]
    assert row.rank_lost_30d == pytest.approx(0.3)
    assert row.budget_lost_30d == pytest.approx(0.5)
    assert row.avg_target_cpa_30d == pytest.approx(8.0) and row.avg_target_roas_30d == pytest.approx(2.0)
    assert row.video_views_30d == 7 and row.video_views_custom == 100
    assert (row.target_cpa, row.target_roas) == (5.0, None)

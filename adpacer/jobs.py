"""Named jobs: each reads the tables below ``root`` and returns a DataFrame.

Every job takes ``(spark, root)``.  The run day comes from the session
setting ``spark.adpacer.asOf`` (ISO date) when set; otherwise it is the UTC
day of the newest exchange-rate fetch in ``fx_batches``, because the rate
fetch is the first step of each daily run; otherwise today in UTC.
``spark.adpacer.targetCurrency`` sets the reporting currency, and
``spark.adpacer.customStart`` and ``spark.adpacer.customEnd`` the custom
range, in days back from the run day.  ``spark.adpacer.reportingCurrencies``
lists the currencies that ``reporting_currency_totals`` offers.
Jobs that write tables (the reporting table, restated facts, the rate
table) write below the session's shared work folder and return the table
read back.  With ``spark.adpacer.tablesDir`` set, they keep these tables there
between runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpacer import schemas
from adpacer.config import Config
from adpacer.operators import dimensions as dim
from adpacer.operators import fx
from adpacer.operators import metrics as met
from adpacer.operators import recommendations as rec
from adpacer.operators import strategies as strat
from adpacer.plans import allocation as alloc
from adpacer.plans import budget_changes as chg
from adpacer.plans import currencies as cur
from adpacer.plans import fx_refresh as fxr
from adpacer.plans import history as hist
from adpacer.plans import measures as ms
from adpacer.plans import readiness
from adpacer.plans import reports as rp
from adpacer.plans.budget_options import budget_options as offered_levels
from adpacer.plans.catch_up import catch_up
from adpacer.plans.pipeline import DailyTables
from adpacer.plans.report import recommendation_report as build_report
from adpacer.plans.reporting_delay import reporting_delay as delay_by_account
from adpacer.plans.restate import read_partitioned, restate
from adpacer.sources import sinks
from adpacer.sources.tables import Tables, find_table, scan_optional_family
from adpacer.sources.versioned import VersionedTable
from adpacer.sources.workspace import run_dir, tables_dir

AS_OF_CONF = "spark.adpacer.asOf"
CURRENCY_CONF = "spark.adpacer.targetCurrency"
CURRENCIES_CONF = "spark.adpacer.reportingCurrencies"
CUSTOM_START_CONF, CUSTOM_END_CONF = "spark.adpacer.customStart", "spark.adpacer.customEnd"


def run_day(spark: SparkSession, root: str) -> dt.date:
    """The run day for the tables below ``root`` (see the module docstring)."""
    explicit = spark.conf.get(AS_OF_CONF, None)
    if explicit:
        return dt.date.fromisoformat(explicit)
    batches = scan_optional_family(spark, root, "fx_batches")
    if batches is not None:
        tz = spark.conf.get("spark.sql.session.timeZone")
        day = batches.agg(F.max(fx.utc_day("fetched_at", tz))).first()[0]
        if day is not None:
            return day
    return dt.datetime.now(dt.timezone.utc).date()


def run_config(spark: SparkSession, root: str, **defaults) -> Config:
    """The run's parameters: the run day and what the session sets, else ``defaults`` (see the module docstring)."""
    cfg = Config(as_of=run_day(spark, root), **defaults)
    start = int(spark.conf.get(CUSTOM_START_CONF, str(cfg.custom_start)))
    end = int(spark.conf.get(CUSTOM_END_CONF, str(cfg.custom_end)))
    if start <= end:
        raise ValueError(f"{CUSTOM_START_CONF} ({start}) must lie further back than {CUSTOM_END_CONF} ({end})")
    return replace(cfg, target_currency=spark.conf.get(CURRENCY_CONF, cfg.target_currency),
                   custom_start=start, custom_end=end)


def daily(spark: SparkSession, root: str) -> DailyTables:
    return DailyTables(Tables(spark, root), run_config(spark, root))


# Dimensions ----------------------------------------------------------------

def latest_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Current name, currency and manager shard of every account."""
    return daily(spark, root).latest_accounts


def latest_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Newest rate of each base and target currency pair."""
    return daily(spark, root).latest_fx_rates


def latest_campaign_settings(spark: SparkSession, root: str) -> DataFrame:
    """Current feature flag and asset-automation flags of each campaign."""
    return daily(spark, root).latest_campaign_settings


def automation_flags_exact(spark: SparkSession, root: str) -> DataFrame:
    """Asset-automation flags matched on the exact automation type."""
    return dim.automation_flags_exact(Tables(spark, root)["campaign_settings"])


def latest_campaign_targets(spark: SparkSession, root: str) -> DataFrame:
    """Latest bid targets of each campaign from its newest day that sets any."""
    return daily(spark, root).latest_campaign_targets


def latest_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Current campaign attributes with budget and portfolio ids and flags."""
    return daily(spark, root).latest_campaigns


def latest_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Current amount, name, delivery method and sharing of every budget."""
    return daily(spark, root).latest_budgets


def latest_budget_periods(spark: SparkSession, root: str) -> DataFrame:
    """Current period type of every budget."""
    return daily(spark, root).latest_budget_periods


def strategy_union(spark: SparkSession, root: str) -> DataFrame:
    """All portfolio strategy rows, owned and accessible, with ownership tags."""
    t = Tables(spark, root)
    return strat.strategy_union(t["strategies"], t.optional("accessible_strategies"))


def portfolio_strategies(spark: SparkSession, root: str) -> DataFrame:
    """One row per portfolio strategy for joining to campaigns."""
    return daily(spark, root).portfolio_strategies


def campaigns_by_budget(spark: SparkSession, root: str) -> DataFrame:
    """Per account and budget, the current campaigns drawing on it."""
    return daily(spark, root).campaigns_by_budget


def currency_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Account currencies with their latest usable rate to the target currency."""
    t = daily(spark, root)
    return rp.currency_coverage(t.latest_accounts, t.latest_fx_rates, t.cfg)


# Metrics -------------------------------------------------------------------

def last_reporting_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each account's latest reported day before the run day."""
    return daily(spark, root).last_reporting_dates


def rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday, 7-day, 30-day and custom-range totals per campaign."""
    return daily(spark, root).rolling_metrics


def auction_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Lost impression shares, video views and observed targets per campaign."""
    return daily(spark, root).auction_metrics


def rolling_metrics_deduped(spark: SparkSession, root: str) -> DataFrame:
    """30-day campaign totals counting each fact once across shards."""
    t = daily(spark, root)
    return met.rolling_metrics_deduped(t.tables["campaign_stats"], t.cfg)


def shard_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Accounts delivered by more than one manager shard."""
    t = daily(spark, root)
    return met.shard_overlap_audit(t.tables["accounts"], t.counted_stats)


def campaign_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """ROAS, CPA, CPM and CPV for 30 days and the custom range."""
    return daily(spark, root).campaign_efficiency


def budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's share of the daily budget, 30-day budget and headroom."""
    return daily(spark, root).budget_pacing.select(*ms.PACING_COLUMNS)


def shared_budget_usage(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's spend of all campaigns on a shared budget against it."""
    return ms.shared_budget_usage(daily(spark, root).budget_pacing)


def campaign_bidding_targets(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio flags and effective bid targets of each current campaign."""
    return daily(spark, root).campaign_bidding_targets


def average_targets(spark: SparkSession, root: str) -> DataFrame:
    """Target used to judge each campaign in each window."""
    return daily(spark, root).average_targets


def target_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Actual 30-day ROAS and CPA minus the 30-day target."""
    t = daily(spark, root)
    return ms.target_gaps(t.average_targets, t.campaign_efficiency)


# Recommendations -----------------------------------------------------------

def eligible_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the six reported types loaded within the last 30 days."""
    return daily(spark, root).eligible_recommendations.select(*rec.ELIGIBLE_COLUMNS)


def latest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The current recommendation of each type for each campaign."""
    return rec.latest_recommendations(daily(spark, root).current_recommendations)


def recommendation_impact(spark: SparkSession, root: str) -> DataFrame:
    """Weekly base and potential forecast metrics of each current recommendation."""
    return daily(spark, root).recommendation_impact


def recommendation_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Target multipliers and donor budget id of each current recommendation."""
    return daily(spark, root).recommendation_payloads


def recommended_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Current and recommended daily budget of each current recommendation."""
    return daily(spark, root).recommended_budgets


def recommendation_link_ids(spark: SparkSession, root: str) -> DataFrame:
    """Link id decoded from each current recommendation's name."""
    return daily(spark, root).recommendation_link_ids


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Identity rows of the report, written as the reporting table and read back."""
    t = daily(spark, root)
    return sinks.replace_table(t.report_rows, f"{tables_dir(spark, 'report_rows')}/report_rows")


def recommendation_links(spark: SparkSession, root: str) -> DataFrame:
    """Deep links to the recommendation page and campaign overview."""
    t = daily(spark, root)
    from adpacer.functions import links

    j = t.report_base
    base = t.cfg.link_base_url
    return j.select("recommendation_id", links.details_url(base, "link_id").alias("details_url"),
                    links.campaign_url(base, "campaign_id", "link_id").alias("campaign_url"))


def unmatched_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Current eligible recommendations the report drops, with the reason."""
    t = daily(spark, root)
    return rec.unmatched_recommendations(t.eligible_recommendations, t.report_rows, t.latest_campaigns)


def recommendation_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Order of the recommendations within each campaign."""
    return daily(spark, root).recommendation_ranking


def stale_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Current recommendations absent from their shard's newest snapshot."""
    t = daily(spark, root)
    return rec.stale_recommendations(t.tables["recommendations"], t.current_recommendations)


def weekly_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Extra weekly cost, conversions and value each recommendation forecasts."""
    return daily(spark, root).weekly_uplift


def forecast_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """CPA and ROAS of the base and potential forecasts."""
    return ms.forecast_efficiency(daily(spark, root).recommendation_impact)


def projected_value(spark: SparkSession, root: str) -> DataFrame:
    """Conversion value of the potential forecast, scaled to each window."""
    t = daily(spark, root)
    return ms.projected_value(t.report_base, t.rolling_metrics, t.cfg)


def target_currency_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Report amounts in the reporting currency."""
    t = daily(spark, root)
    return ms.target_currency_amounts(t.report_base)


def recommended_targets(spark: SparkSession, root: str) -> DataFrame:
    """Proposed new target CPA or ROAS."""
    return daily(spark, root).recommended_targets


def reallocation_sources(spark: SparkSession, root: str) -> DataFrame:
    """Donor budget of each move-unused-budget recommendation."""
    return daily(spark, root).reallocation_rows.select(*ms.REALLOCATION_COLUMNS)


# Reports -------------------------------------------------------------------

def recommendation_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily 104-column report, written as the reporting table and read back."""
    t = daily(spark, root)
    return sinks.replace_table(build_report(t), f"{tables_dir(spark, 'recommendation_report')}/report")


def budget_limited_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Best-ranked budget recommendation per campaign with its weekly uplift."""
    t = daily(spark, root)
    return rp.budget_limited_campaigns(t.report_base, t.auction_metrics)


def spend_vs_budget(spark: SparkSession, root: str) -> DataFrame:
    """Spend against budget once per campaign with recommendations."""
    t = daily(spark, root)
    return rp.spend_vs_budget(t.report_base, t.budget_pacing)


def budget_reallocations(spark: SparkSession, root: str) -> DataFrame:
    """Donor, recipient and amount of each unused-budget move."""
    t = daily(spark, root)
    return rp.budget_reallocations(t.reallocation_rows)


def target_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Current, actual and proposed targets of bid-target recommendations."""
    t = daily(spark, root)
    return rp.target_adjustments(t.report_base, t.campaign_bidding_targets, t.campaign_efficiency)


def account_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per account: 30-day spend and top weekly uplift in the reporting currency."""
    t = daily(spark, root)
    return rp.account_rollup(t.report_base, t.rolling_metrics)


def manager_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per manager shard: sums of its accounts' rollups."""
    t = daily(spark, root)
    rollup = rp.account_rollup(t.report_base, t.rolling_metrics)
    return rp.manager_rollup(t.tables["accounts"], rollup)


# Exchange rates --------------------------------------------------------------

def fx_quote_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every landed rate fetch, in arrival order."""
    return fx.fx_quote_rows(Tables(spark, root)["fx_batches"])


def fx_batch_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Valid, deduplicated quotes of every fetch."""
    return fx.fx_batch_quotes(fx_quote_rows(spark, root))


def fx_merge_source(spark: SparkSession, root: str) -> DataFrame:
    """The rows each fetch would upsert into the rate table."""
    return fx.fx_merge_source(fx_batch_quotes(spark, root))


def fx_lookback(spark: SparkSession, root: str) -> DataFrame:
    """How far back the next rate fetch reaches."""
    t = daily(spark, root)
    return fx.fx_lookback(t.tables.or_empty("fx_rates"), t.cfg)


def fx_table_state(spark: SparkSession, root: str) -> DataFrame:
    """The rate table, created empty with its fixed schema when absent."""
    current = scan_optional_family(spark, root, "fx_rates")
    if current is not None:
        return current
    path = f"{root.rstrip('/')}/fx_rates"
    spark.createDataFrame([], schemas.FX_RATES).write.mode("errorifexists").parquet(path)
    return sinks.read_back(spark, path, schemas.FX_RATES)


def _rate_store(spark: SparkSession, job: str) -> VersionedTable:
    return VersionedTable(spark, f"{tables_dir(spark, job)}/fx_rates", schemas.FX_RATES)


def fx_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The rate table after applying the newest fetch.

    The run day of the merge is the UTC day of that fetch.  The table is
    seeded from ``fx_rates`` below ``root`` and written as a new version.
    """
    t = Tables(spark, root)
    cfg = run_config(spark, root)
    return fxr.refresh_newest(_rate_store(spark, "fx_refresh"), t.optional("fx_rates"), t["fx_batches"], cfg)


def fx_stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The rate table after streaming every landed fetch in fetch order."""
    from adpacer.streaming.fx_stream import read_fetch_stream, start_fx_stream

    t = Tables(spark, root)
    cfg = run_config(spark, root)
    work = run_dir(spark, "fx_stream_refresh")
    store = VersionedTable(spark, f"{work}/fx_rates", schemas.FX_RATES)
    stream = read_fetch_stream(spark, find_table(spark, root, "fx_batches"))
    query = start_fx_stream(stream, store, t.optional("fx_rates"), cfg, f"{work}/checkpoint")
    query.awaitTermination()
    return store.read()


# Restated facts --------------------------------------------------------------

def _restated(spark: SparkSession, root: str, name: str) -> DataFrame:
    t = daily(spark, root)
    path = f"{tables_dir(spark, name)}/{name}"
    raw = t.tables[name]
    restate(spark, raw, path, max_broadcast_rows=t.cfg.broadcast_row_limit)
    return read_partitioned(spark, path, raw.schema)


def stats_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Effective daily statistics, partitioned by shard and day."""
    return _restated(spark, root, "campaign_stats")


def metrics_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Effective daily bid and auction metrics, partitioned by shard and day."""
    return _restated(spark, root, "campaign_metrics")


def source_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the report's inputs are ready."""
    t = Tables(spark, root)
    return readiness.source_readiness(spark, {"recommendations": t.optional("recommendations"),
                                              "fx_rates": t.optional("fx_rates")})


def daily_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run; returns the written recommendation report."""
    from adpacer.plans.daily_cycle import run_daily_cycle

    return run_daily_cycle(spark, root, tables_dir(spark, "daily_cycle"), run_config(spark, root))


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """The recommendations each day's report held, from the first load to the run day."""
    t = Tables(spark, root)
    cfg = run_config(spark, root)
    path = f"{tables_dir(spark, 'report_history')}/report_history"
    return hist.rebuild_history(t["recommendations"], t["campaigns"], path, cfg)


def catch_up_runs(spark: SparkSession, root: str) -> DataFrame:
    """A log of the last week's daily runs, made up in order on tables that each run continues."""
    cfg = run_config(spark, root)
    first = cfg.as_of - dt.timedelta(days=6)
    return catch_up(Tables(spark, root), f"{run_dir(spark, 'catch_up_runs')}", first, cfg)


def target_changes(spark: SparkSession, root: str) -> DataFrame:
    """How often each campaign's own bid targets changed in the last 30 days."""
    t = daily(spark, root)
    return met.target_changes(t.counted_metrics, t.cfg)


def budget_headroom_by_manager(spark: SparkSession, root: str) -> DataFrame:
    """Unused 30-day budget per manager shard in the reporting currency."""
    t = daily(spark, root)
    return alloc.headroom_by_manager(_headroom(t), t.latest_accounts, t.target_rates, t.tables["accounts"])


def _headroom(t: DailyTables) -> DataFrame:
    spend = met.rolling_metrics_deduped(t.tables["campaign_stats"], t.cfg)
    return alloc.budget_headroom(t.latest_budgets, t.latest_campaigns, spend, t.cfg)


def budget_reallocation_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each account's unused 30-day budget, granted to its budget-limited campaigns by return."""
    t = daily(spark, root)
    limited = rp.budget_limited_campaigns(t.report_base, t.auction_metrics)
    return alloc.reallocation_plan(limited, t.latest_campaigns, _headroom(t), t.cfg)


def _changes(t: DailyTables) -> tuple[DataFrame, DataFrame]:
    changes = chg.budget_changes(t.tables["budgets"], t.cfg)
    return changes, chg.campaign_effects(changes, t.latest_campaigns, t.tables["campaign_stats"], t.cfg)


def budget_change_effects(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend and conversions in the week before and after each change of a budget."""
    t = daily(spark, root)
    return chg.budget_change_effects(*_changes(t), t.cfg)


def recommendation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Forecast against actual weekly cost and conversions after each recommended raise of a budget."""
    t = daily(spark, root)
    return chg.recommendation_outcomes(*_changes(t), t.latest_campaigns, t.tables["recommendations"],
                                       t.tables["campaigns"], t.cfg)


def budget_options(spark: SparkSession, root: str) -> DataFrame:
    """What each budget level that a current recommendation offers would cost and bring per week."""
    return offered_levels(daily(spark, root).current_recommendations)


def reporting_delay(spark: SparkSession, root: str) -> DataFrame:
    """Share of an account's daily results that is known 1 to 29 days later."""
    t = daily(spark, root)
    return delay_by_account(t.tables["campaign_stats"], t.cfg)


def spend_at_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each account's daily spend in the reporting currency at that day's exchange rate."""
    t = daily(spark, root)
    rates = cur.full_rate_history(t.tables.optional("fx_rates"), t.tables["fx_batches"],
                                  f"{run_dir(spark, 'spend_at_daily_rates')}/fx_rates", t.cfg)
    return cur.spend_at_daily_rates(t.tables["campaign_stats"], t.latest_accounts, rates, t.cfg)


def reporting_currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Account spend and conversion value over the custom range in each reporting currency on offer.

    The custom range is the second month before the run day (61 to 31 days back) unless the session sets one.
    """
    t = DailyTables(Tables(spark, root), run_config(spark, root, custom_start=61, custom_end=31))
    currencies = [c.strip() for c in spark.conf.get(CURRENCIES_CONF, "EUR,USD,GBP").split(",")]
    return cur.reporting_currency_totals(t.rolling_metrics, t.latest_accounts, t.tables["fx_currency_batches"], currencies,
                                         run_dir(spark, "reporting_currency_totals"), t.cfg)

"""The shared intermediate tables of one daily run.

``DailyTables`` builds each reduced table once, lazily, from the raw inputs
of one root folder and one ``Config``.  Every job and the full report draw
on the same instances, so a plan that needs, say, the current campaigns in
two places refers to one subplan and Spark can reuse its exchange.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.config import Config
from adpacer.operators import dimensions as dim
from adpacer.operators import metrics as met
from adpacer.operators import recommendations as rec
from adpacer.operators import strategies as strat
from adpacer.operators.restatement import counted_facts
from adpacer.plans import measures as ms
from adpacer.sources.tables import Tables


class DailyTables:
    def __init__(self, tables: Tables, cfg: Config):
        self.tables = tables
        self.cfg = cfg

    # Restated facts -----------------------------------------------------
    @cached_property
    def counted_stats(self) -> DataFrame:
        stats = self.tables["campaign_stats"]
        if self.cfg.dedupe_shards:
            return met.deduped_facts(stats.where(met.in_horizon(F.col("segments_date"), self.cfg)), self.cfg)
        return counted_facts(stats, self.cfg.broadcast_row_limit)

    @cached_property
    def counted_metrics(self) -> DataFrame:
        return counted_facts(self.tables["campaign_metrics"], self.cfg.broadcast_row_limit)

    # Dimensions ---------------------------------------------------------
    @cached_property
    def latest_accounts(self) -> DataFrame:
        return dim.latest_accounts(self.tables["accounts"])

    @cached_property
    def latest_fx_rates(self) -> DataFrame:
        return dim.latest_fx_rates(self.tables.or_empty("fx_rates"))

    @cached_property
    def latest_campaign_settings(self) -> DataFrame:
        return dim.latest_campaign_settings(self.tables["campaign_settings"], self.cfg.exact_setting_match)

    @cached_property
    def latest_campaigns(self) -> DataFrame:
        return dim.latest_campaigns(self.tables["campaigns"], self.latest_campaign_settings)

    @cached_property
    def latest_budgets(self) -> DataFrame:
        return dim.latest_budgets(self.tables["budgets"])

    @cached_property
    def latest_budget_periods(self) -> DataFrame:
        return dim.latest_budget_periods(self.tables["budget_settings"])

    @cached_property
    def campaigns_by_budget(self) -> DataFrame:
        return dim.campaigns_by_budget(self.latest_campaigns)

    @cached_property
    def strategy_rows(self) -> DataFrame:
        return strat.strategy_rows(self.tables["strategies"], self.tables.optional("accessible_strategies"))

    @cached_property
    def portfolio_strategies(self) -> DataFrame:
        return strat.portfolio_strategies(self.strategy_rows)

    # Metrics --------------------------------------------------------------
    @cached_property
    def last_reporting_dates(self) -> DataFrame:
        return met.last_reporting_dates(self.counted_stats, self.cfg)

    @cached_property
    def rolling_metrics(self) -> DataFrame:
        return met.rolling_metrics(self.counted_stats, self.last_reporting_dates, self.cfg)

    @cached_property
    def latest_campaign_targets(self) -> DataFrame:
        return met.latest_campaign_targets(self.counted_metrics)

    @cached_property
    def auction_metrics(self) -> DataFrame:
        return met.auction_metrics(self.counted_metrics, self.latest_campaign_targets, self.cfg)

    @cached_property
    def campaign_bidding_targets(self) -> DataFrame:
        return ms.campaign_bidding_targets(self.latest_campaigns, self.portfolio_strategies,
                                           self.latest_campaign_targets)

    @cached_property
    def average_targets(self) -> DataFrame:
        return ms.average_targets(self.campaign_bidding_targets, self.auction_metrics)

    @cached_property
    def campaign_efficiency(self) -> DataFrame:
        return ms.campaign_efficiency(self.rolling_metrics, self.auction_metrics)

    @cached_property
    def budget_pacing(self) -> DataFrame:
        return ms.budget_pacing_rows(self.latest_campaigns, self.latest_budgets, self.rolling_metrics, self.cfg)

    # Recommendations ------------------------------------------------------
    @cached_property
    def eligible_recommendations(self) -> DataFrame:
        return rec.eligible_recommendations(self.tables["recommendations"], self.cfg)

    @cached_property
    def current_recommendations(self) -> DataFrame:
        return rec.current_recommendations(self.eligible_recommendations)

    @cached_property
    def recommendation_values(self) -> DataFrame:
        return rec.recommendation_values(self.current_recommendations)

    @cached_property
    def recommendation_impact(self) -> DataFrame:
        return rec.recommendation_impact(self.recommendation_values)

    @cached_property
    def recommendation_payloads(self) -> DataFrame:
        return rec.recommendation_payloads(self.recommendation_values)

    @cached_property
    def recommended_budgets(self) -> DataFrame:
        return rec.recommended_budgets(self.recommendation_values)

    @cached_property
    def recommendation_link_ids(self) -> DataFrame:
        return rec.recommendation_link_ids(self.recommendation_values)

    @cached_property
    def target_rates(self) -> DataFrame:
        return ms.target_rates(self.latest_fx_rates, self.cfg)

    @cached_property
    def report_base(self) -> DataFrame:
        return ms.report_base(self.recommendation_values, self.latest_campaigns, self.latest_accounts,
                              self.target_rates, self.cfg)

    @cached_property
    def report_rows(self) -> DataFrame:
        return self.report_base.select(*rec.ROW_COLUMNS)

    @cached_property
    def recommendation_ranking(self) -> DataFrame:
        return self.report_base.select(*rec.RANKING_COLUMNS)

    @cached_property
    def weekly_uplift(self) -> DataFrame:
        return ms.weekly_uplift(self.recommendation_impact)

    @cached_property
    def recommended_targets(self) -> DataFrame:
        return ms.recommended_targets(self.report_base, self.campaign_bidding_targets)

    @cached_property
    def reallocation_rows(self) -> DataFrame:
        return ms.reallocation_rows(self.report_base, self.latest_budgets, self.latest_budget_periods,
                                    self.campaigns_by_budget)

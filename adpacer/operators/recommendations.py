"""Current recommendations and what their JSON payloads say.

Only six types are reported: three budget types, move-unused-budget, and
the two bid-target types, each loaded within the last 30 days.  Per
campaign and type the newest one is current; every later step works on
those rows, which carry their full recommendation record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.config import Config
from adpacer.functions import links, payloads
from adpacer.functions.columns import numeric_text, segment, segment_id
from adpacer.operators.latest import latest_per_key
from adpacer.sources.tables import scan_load_window

REC_ID = "recommendation_resource_name"


def eligible_recommendations(recs: DataFrame, cfg: Config) -> DataFrame:
    """Rows of the reported types loaded on or after ``as_of - 30``.

    The load filter is a partition filter on tables partitioned by load day.
    Rows keep all their columns, plus ``recommendation_id`` and the campaign
    path segment as text.
    """
    rows = scan_load_window(recs, cfg.as_of, cfg.recommendation_max_age)
    rows = rows.where(F.col("recommendation_type").isin(*cfg.report_types))
    return rows.withColumn("recommendation_id", F.col(REC_ID)).withColumn(
        "campaign_segment", segment("recommendation_campaign", 3))


ELIGIBLE_COLUMNS = ["recommendation_id", "recommendation_type", "campaign_segment", "load_date", "source_suffix"]


def current_recommendations(eligible: DataFrame) -> DataFrame:
    """Newest eligible row per campaign segment and type, full record kept.

    Rows without a campaign segment are not current: they cannot be matched
    to a campaign.  Ties on the newest day go to the smallest name, then
    shard, so the choice is repeatable.
    """
    rows = eligible.where(F.col("campaign_segment").isNotNull())
    latest = latest_per_key(rows, ["campaign_segment", "recommendation_type"], [
        F.col("load_date").desc(), F.col("recommendation_id").asc(), F.col("source_suffix").asc()])
    return latest.withColumn("recommendation_date", F.col("load_date"))


def latest_recommendations(current: DataFrame) -> DataFrame:
    return current.select("campaign_segment", "recommendation_type", "recommendation_id", "recommendation_date")


def impact_columns() -> list:
    return payloads.impact_columns("recommendation_impact")


IMPACT_COLUMNS = [
    "recommendation_id", "base_cost", "potential_cost", "base_clicks", "potential_clicks",
    "base_conversions", "potential_conversions", "base_value", "potential_value",
    "base_impressions", "potential_impressions", "base_video_views", "potential_video_views",
]


def payload_columns() -> list:
    """Target multipliers and the donor budget id from the type payloads."""
    move = payloads.parse_json("recommendation_move_unused_budget_recommendation", payloads.MOVE_SCHEMA)
    return [
        payloads.target_multiplier("recommendation_raise_target_cpa_recommendation").alias("cpa_multiplier"),
        payloads.target_multiplier("recommendation_lower_target_roas_recommendation").alias("roas_multiplier"),
        segment_id(move["excessCampaignBudget"], 3).alias("donor_budget_id"),
    ]


def budget_columns() -> list:
    """Current and new daily budget.

    The first of the budget payload, the forecasting payload and the move
    payload's budget recommendation that has a value; otherwise the weekly
    forecast cost over seven.  The marginal-ROI payload is not read, so that
    type (and the target types) use the forecast fallback.
    """
    budget = payloads.parse_json("recommendation_campaign_budget_recommendation", payloads.BUDGET_SCHEMA)
    forecast = payloads.parse_json("recommendation_forecasting_campaign_budget_recommendation", payloads.BUDGET_SCHEMA)
    move = payloads.parse_json("recommendation_move_unused_budget_recommendation", payloads.MOVE_SCHEMA)
    impact = payloads.parse_json("recommendation_impact", payloads.IMPACT_SCHEMA)

    def pick(field: str, side: str):
        return F.coalesce(
            numeric_text(budget[field]),
            numeric_text(forecast[field]),
            numeric_text(move["budgetRecommendation"][field]),
            numeric_text(impact[side]["costMicros"]) / 7,
        ) / 1e6

    return [pick("currentBudgetAmountMicros", "baseMetrics").alias("current_budget"),
            pick("recommendedBudgetAmountMicros", "potentialMetrics").alias("new_budget")]


def link_columns() -> list:
    """Account id text from the resource name and the link id in its token."""
    account = segment(REC_ID, 1)
    return [account.alias("link_account_id"), links.link_id(REC_ID, account).alias("link_id")]


BASE_COLUMNS = ["recommendation_id", "recommendation_type", "recommendation_date", "campaign_segment"]


def recommendation_values(current: DataFrame) -> DataFrame:
    """Every value read from a current recommendation's record, in one projection.

    Each JSON column is parsed once; the forecast, budgets, payload fields
    and link id of a recommendation sit on one row, so later steps never
    join recommendation-level tables with each other.
    """
    return current.select(*BASE_COLUMNS, *impact_columns(), *budget_columns(), *payload_columns(),
                          *link_columns())


def recommendation_impact(values: DataFrame) -> DataFrame:
    """Weekly base and potential forecast metrics of each current row."""
    return values.select(*IMPACT_COLUMNS)


def recommendation_payloads(values: DataFrame) -> DataFrame:
    return values.select("recommendation_id", "cpa_multiplier", "roas_multiplier", "donor_budget_id")


def recommended_budgets(values: DataFrame) -> DataFrame:
    return values.select("recommendation_id", "current_budget", "new_budget")


def recommendation_link_ids(values: DataFrame) -> DataFrame:
    return values.select("recommendation_id", F.col("link_account_id").alias("account_id"), "link_id")


CAMPAIGN_COLUMNS = ["campaign_name", "channel_type", "channel_sub_type", "bidding_strategy_type", "budget_id",
                    "strategy_id", "portfolio_resource_name", "is_ai_max", "url_expansion_enabled",
                    "text_customization_enabled"]
ROW_COLUMNS = ["recommendation_id", "recommendation_type", "recommendation_date", "account_id", "campaign_id",
               "campaign_name", "account_name", "manager_id", "run_ts"]


def match_campaigns(recs: DataFrame, campaigns: DataFrame, accounts: DataFrame, cfg: Config) -> DataFrame:
    """Each current recommendation matched to its campaign and account.

    ``campaigns`` is ``latest_campaigns`` and ``accounts`` is
    ``latest_accounts``.  The campaign segment must equal the campaign id
    written in decimal, so a leading zero never matches; unmatched rows are
    dropped.  When several accounts hold the campaign id, the lowest
    account id wins, leaving one row per recommendation.  The campaign's
    attributes and the account's name, shard and currency come along.
    """
    camp = campaigns.select(F.col("customer_id").alias("account_id"), "campaign_id", *CAMPAIGN_COLUMNS,
                            F.col("campaign_id").cast("string").alias("_campaign_text"))
    matched = recs.join(camp, recs["campaign_segment"] == camp["_campaign_text"], "inner").drop("_campaign_text")
    one = latest_per_key(matched, ["recommendation_id"], [F.col("account_id").asc(), F.col("campaign_id").asc()])
    acct = accounts.select(F.col("customer_id").alias("account_id"), "account_name", "manager_id", "currency_code")
    return one.join(acct, "account_id", "left").withColumn(
        "run_ts", F.lit(cfg.run_timestamp).cast("timestamp"))


def with_rank(rows: DataFrame) -> DataFrame:
    """Number each campaign's rows: known new budget first, newest, then type.

    ``rows`` must carry ``new_budget``.  The recommendation id breaks any
    remaining tie, so the numbering is repeatable.
    """
    from pyspark.sql import Window

    rows = rows.withColumn("has_new_budget", F.col("new_budget").isNotNull())
    w = Window.partitionBy("campaign_id").orderBy(
        F.col("has_new_budget").desc(), F.col("recommendation_date").desc(),
        F.col("recommendation_type").asc(), F.col("recommendation_id").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("long"))


RANKING_COLUMNS = ["recommendation_id", "campaign_id", "recommendation_type", "recommendation_date",
                   "has_new_budget", "rank"]


def unmatched_recommendations(eligible: DataFrame, rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Current eligible rows the report drops, with the reason.

    Rows with a campaign segment are the current ones per segment and type;
    those without one are reduced to their newest load per name.
    """
    with_segment = current_recommendations(eligible)
    no_segment = latest_per_key(eligible.where(F.col("campaign_segment").isNull()), ["recommendation_id"], [
        F.col("load_date").desc(), F.col("recommendation_type").asc(), F.col("source_suffix").asc()])
    cols = ["recommendation_id", "recommendation_type", "campaign_segment",
            F.col("load_date").alias("recommendation_date")]
    candidates = with_segment.select(*cols).unionByName(no_segment.select(*cols))
    candidates = latest_per_key(candidates, ["recommendation_id"], [
        F.col("recommendation_date").desc(), F.col("recommendation_type").asc(),
        F.col("campaign_segment").asc_nulls_first()])
    dropped = candidates.join(rows.select("recommendation_id"), "recommendation_id", "left_anti")
    return dropped.select(
        "recommendation_id", "recommendation_type", "campaign_segment", "recommendation_date",
        F.when(F.col("campaign_segment").isNull(), F.lit("no_campaign")).otherwise(F.lit("unknown_campaign"))
        .alias("reason"))


def stale_recommendations(recs: DataFrame, current: DataFrame) -> DataFrame:
    """Current rows missing from their shard's newest snapshot.

    ``last_seen`` is the newest load of the recommendation anywhere;
    ``shard_last`` the newest load of any shard that ever held it.  Both
    come from one aggregate per name and shard.
    """
    held = recs.groupBy(F.col(REC_ID).alias("recommendation_id"), "source_suffix").agg(F.max("load_date").alias("_last"))
    shard_newest = recs.groupBy("source_suffix").agg(F.max("load_date").alias("_shard_newest"))
    seen = (held.join(shard_newest, "source_suffix", "left").groupBy("recommendation_id")
            .agg(F.max("_last").alias("last_seen"), F.max("_shard_newest").alias("shard_last")))
    cur = current.select("recommendation_id", "recommendation_type").dropDuplicates(["recommendation_id"])
    out = cur.join(seen, "recommendation_id")
    return out.where(F.col("last_seen") < F.col("shard_last")).select(
        "recommendation_id", "recommendation_type", "last_seen", "shard_last",
        F.datediff("shard_last", "last_seen").cast("int").alias("days_stale"))

"""The budget levels that recommendations offer, with what each would cost and bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpacer.functions import payloads
from adpacer.functions.columns import numeric_text
from adpacer.operators.recommendations import impact_columns

PAYLOADS = ["recommendation_campaign_budget_recommendation", "recommendation_forecasting_campaign_budget_recommendation",
            "recommendation_marginal_roi_campaign_budget_recommendation"]
MOVE_PAYLOAD = "recommendation_move_unused_budget_recommendation"
_OPTIONS = T.StructType([T.StructField("budgetOptions", T.StringType())])
_MOVE_OPTIONS = T.StructType([T.StructField("budgetRecommendation", _OPTIONS)])
_LEVEL = T.StructType([T.StructField("budgetAmountMicros", T.StringType()), T.StructField("impact", payloads.IMPACT_SCHEMA)])


def _offered() -> Column:
    """The first array of options, as JSON texts, that is not empty."""
    texts = [payloads.parse_json(c, _OPTIONS)["budgetOptions"] for c in PAYLOADS]
    texts.append(payloads.parse_json(MOVE_PAYLOAD, _MOVE_OPTIONS)["budgetRecommendation"]["budgetOptions"])
    arrays = [payloads.json_elements(t) for t in texts]
    return F.coalesce(*[F.when(F.size(a) > 0, a) for a in arrays])


def _level(text: Column, position: Column) -> Column:
    """One option as a struct that sorts by amount, then by its place in the array."""
    option = F.from_json(text, _LEVEL, payloads.STRICT_JSON)
    gain = option["impact"]["potentialMetrics"]
    return F.struct((numeric_text(option["budgetAmountMicros"]) / 1e6).alias("amount"), position.alias("position"),
                    (numeric_text(gain["costMicros"]) / 1e6).alias("cost"), numeric_text(gain["clicks"]).alias("clicks"))


def budget_options(current: DataFrame) -> DataFrame:
    """One row per budget level of each current recommendation, the smallest budget first.

    ``cost_per_extra_click`` compares a level with the one below it, and the
    first with the forecast for no change; it is NULL where clicks do not rise.
    Options without a numeric budget are left out.  The levels of a
    recommendation stay in one row until they are ordered, so nothing is shuffled.
    """
    levels = F.array_sort(F.filter(F.transform("_texts", _level), lambda o: o["amount"].isNotNull()))
    rows = (current.select("recommendation_id", "campaign_segment", *impact_columns(), _offered().alias("_texts"))
            .withColumn("_levels", levels))
    rows = rows.select("recommendation_id", "campaign_segment", "base_cost", "base_clicks", "_levels",
                       F.posexplode("_levels").alias("_at", "_option"))
    first, below = F.col("_at") == 0, F.try_element_at("_levels", F.greatest(F.col("_at"), F.lit(1)))
    clicks = F.col("_option.clicks") - F.when(first, F.col("base_clicks")).otherwise(below["clicks"])
    cost = F.col("_option.cost") - F.when(first, F.col("base_cost")).otherwise(below["cost"])
    return rows.select(
        "recommendation_id", "campaign_segment", (F.col("_at") + 1).alias("level"), F.col("_option.amount").alias("daily_budget"),
        F.col("_option.cost").alias("weekly_cost"), F.col("_option.clicks").alias("weekly_clicks"),
        F.when(clicks > 0, cost / clicks).alias("cost_per_extra_click"))

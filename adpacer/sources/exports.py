"""Flattening the platform's nested report exports into the flat families.

The platform delivers each report row as a nested record (for example
``campaign.target_cpa.target_cpa_micros``).  The flat families name each
requested field path with its dots replaced by underscores.  Scalar fields
are copied; message-valued fields are kept as JSON text, which is how the
report later reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field paths requested for each export family, in column order.
REPORT_FIELDS: dict[str, list[str]] = {
    "accounts": ["customer.id", "customer.descriptive_name", "customer.currency_code"],
    "campaigns": ["customer.id", "campaign.id", "campaign.name", "campaign.advertising_channel_type",
                  "campaign.advertising_channel_sub_type", "campaign.bidding_strategy_type",
                  "campaign.campaign_budget", "campaign.bidding_strategy"],
    "budgets": ["customer.id", "campaign_budget.id", "campaign_budget.name", "campaign_budget.amount_micros",
                "campaign_budget.total_amount_micros", "campaign_budget.delivery_method",
                "campaign_budget.explicitly_shared"],
    "campaign_stats": ["customer.id", "campaign.id", "segments.date", "segments.device", "segments.ad_network_type",
                       "metrics.cost_micros", "metrics.conversions", "metrics.conversions_value",
                       "metrics.impressions"],
    "recommendations": ["recommendation.resource_name", "recommendation.type", "recommendation.campaign",
                        "recommendation.campaigns", "recommendation.impact",
                        "recommendation.campaign_budget_recommendation",
                        "recommendation.forecasting_campaign_budget_recommendation",
                        "recommendation.marginal_roi_campaign_budget_recommendation",
                        "recommendation.move_unused_budget_recommendation",
                        "recommendation.raise_target_cpa_recommendation",
                        "recommendation.lower_target_roas_recommendation"],
    "strategies": ["segments.date", "bidding_strategy.id", "bidding_strategy.name", "bidding_strategy.type",
                   "bidding_strategy.target_cpa.target_cpa_micros", "bidding_strategy.target_roas.target_roas",
                   "bidding_strategy.maximize_conversions.target_cpa_micros",
                   "bidding_strategy.maximize_conversion_value.target_roas"],
    "accessible_strategies": ["segments.date", "accessible_bidding_strategy.id", "accessible_bidding_strategy.name",
                              "accessible_bidding_strategy.type", "accessible_bidding_strategy.owner_customer_id",
                              "accessible_bidding_strategy.target_cpa.target_cpa_micros",
                              "accessible_bidding_strategy.target_roas.target_roas",
                              "accessible_bidding_strategy.max_conversions.target_cpa_micros",
                              "accessible_bidding_strategy.max_conversion_value.target_roas"],
    "campaign_metrics": ["segments.date", "campaign.id", "campaign.target_cpa.target_cpa_micros",
                         "campaign.target_roas.target_roas", "campaign.maximize_conversions.target_cpa_micros",
                         "campaign.maximize_conversion_value.target_roas", "metrics.average_target_cpa_micros",
                         "metrics.average_target_roas", "metrics.search_rank_lost_impression_share",
                         "metrics.search_budget_lost_impression_share", "metrics.video_trueview_views"],
    "campaign_settings": ["campaign.id", "campaign.ai_max_setting.enable_ai_max",
                          "campaign.asset_automation_settings"],
    "budget_settings": ["campaign_budget.id", "campaign_budget.period"],
}


def flat_name(path: str) -> str:
    return path.replace(".", "_")


def _field_type(schema: T.DataType, path: str) -> T.DataType | None:
    for part in path.split("."):
        if not isinstance(schema, T.StructType) or part not in schema.fieldNames():
            return None
        schema = schema[part].dataType
    return schema


def flatten_report(raw: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("source_suffix", "load_date"),
                   schema: T.StructType | None = None) -> DataFrame:
    """One flat column per requested field path, plus the ``keep`` columns.

    A path missing from the export gives a NULL column; a message-valued
    field becomes its JSON text.  With ``schema``, columns are cast to the
    family's declared types.
    """
    cols = []
    for path in fields:
        name = flat_name(path)
        kind = _field_type(raw.schema, path)
        if kind is None:
            col = F.lit(None)
        elif isinstance(kind, (T.StructType, T.ArrayType, T.MapType)):
            col = F.to_json(F.col(path))
        else:
            col = F.col(path)
        if schema is not None and name in schema.fieldNames():
            col = col.cast(schema[name].dataType)
        cols.append(col.alias(name))
    extra = [F.col(k) for k in keep if k in raw.columns]
    return raw.select(*cols, *extra)


def export_schema(family: str) -> T.StructType:
    """The nested record schema of a family's export, from its field paths.

    Leaf types are the family's declared column types, so landed exports are
    read without inference.  A message-valued field declared as text is
    read as its JSON text.
    """
    from adpacer import schemas

    flat = schemas.TABLES[family]
    tree: dict = {}
    for path in REPORT_FIELDS[family]:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = flat[flat_name(path)].dataType

    def build(node: dict) -> T.StructType:
        return T.StructType([T.StructField(k, build(v) if isinstance(v, dict) else v) for k, v in node.items()])

    nested = build(tree)
    for extra in ("source_suffix", "load_date"):
        nested = nested.add(flat[extra])
    return nested


def read_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Landed JSON-lines exports; with a schema nothing is inferred."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)

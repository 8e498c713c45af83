"""Reading recommendation JSON: the impact forecast and type payloads.

Each JSON column is parsed once with ``from_json`` into text leaves, and
each leaf is then read as a number only when it is numeric text, so quoted
numbers, bare numbers and junk are all handled the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpacer.functions.columns import col_, numeric_text

# Forecast metrics present in both baseMetrics and potentialMetrics, with the
# output name each one gets.
IMPACT_FIELDS = [
    ("costMicros", "cost"),
    ("clicks", "clicks"),
    ("conversions", "conversions"),
    ("conversionsValue", "value"),
    ("impressions", "impressions"),
    ("videoViews", "video_views"),
]

_METRICS = T.StructType([T.StructField(k, T.StringType()) for k, _ in IMPACT_FIELDS])
IMPACT_SCHEMA = T.StructType([
    T.StructField("baseMetrics", _METRICS),
    T.StructField("potentialMetrics", _METRICS),
])

BUDGET_SCHEMA = T.StructType([
    T.StructField("currentBudgetAmountMicros", T.StringType()),
    T.StructField("recommendedBudgetAmountMicros", T.StringType()),
])
MOVE_SCHEMA = T.StructType([
    T.StructField("excessCampaignBudget", T.StringType()),
    T.StructField("budgetRecommendation", BUDGET_SCHEMA),
])
TARGET_SCHEMA = T.StructType([T.StructField("recommendedTargetMultiplier", T.StringType())])


STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_TEXTS = T.ArrayType(T.StringType())


def json_value(c: Column | str) -> Column:
    """JSON text that holds exactly one value, else NULL.

    The parser stops after the first value it can read.  So the text is read
    as the first element of an array that ends with a known second one, which
    is only reached when nothing else follows the value.
    """
    elements = F.from_json(F.concat(F.lit("["), col_(c), F.lit(',"end"]')), _TEXTS, STRICT_JSON)
    return F.when((F.size(elements) == 2) & (F.get(elements, 1) == "end"), F.get(elements, 0))


def json_elements(c: Column | str) -> Column:
    """The items of a JSON array as text; NULL for NULL, other values and malformed text."""
    value = json_value(c)
    return F.when(col_(c).rlike(r"^[ \t\r\n]*\["), F.from_json(value, _TEXTS, STRICT_JSON))


def parse_json(c: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text; malformed or NULL text gives a NULL struct."""
    return F.from_json(json_value(c), schema, STRICT_JSON)


def impact_columns(impact: Column | str) -> list[Column]:
    """Base and potential forecast metrics; cost converted from micros."""
    parsed = parse_json(impact, IMPACT_SCHEMA)
    out = []
    for key, name in IMPACT_FIELDS:
        for side, prefix in (("baseMetrics", "base"), ("potentialMetrics", "potential")):
            value = numeric_text(parsed[side][key])
            if key == "costMicros":
                value = value / 1e6
            out.append(value.alias(f"{prefix}_{name}"))
    return out


def target_multiplier(payload: Column | str) -> Column:
    return numeric_text(parse_json(payload, TARGET_SCHEMA)["recommendedTargetMultiplier"])

"""Asset-automation flags read from a campaign's settings array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpacer.functions.columns import col_
from adpacer.functions.payloads import STRICT_JSON, json_elements

# Automation types that drive the two report flags, and the opted-in status.
URL_EXPANSION = "FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION"
TEXT_CUSTOMIZATION = "TEXT_ASSET_AUTOMATION"
OPTED_IN = "OPTED_IN"

_ELEMENTS = T.ArrayType(T.StringType())
_OBJECT = T.StructType([
    T.StructField("assetAutomationType", T.StringType()),
    T.StructField("assetAutomationStatus", T.StringType()),
])


def _elements(settings: Column) -> Column:
    """Array items as JSON text, in order; nothing for NULL or bad text."""
    return F.coalesce(json_elements(settings), F.array().cast(_ELEMENTS))


def _first_containing(settings: Column, marker: str) -> Column:
    return F.get(F.filter(_elements(settings), lambda e: e.contains(marker)), 0)


def url_expansion_enabled(settings: Column | str) -> Column:
    """True when the first element mentioning URL expansion is opted in.

    Elements are matched as text, so the marker may appear anywhere in an
    element.  No such element means the automation is on by default.
    """
    first = _first_containing(col_(settings), URL_EXPANSION)
    return F.coalesce(first.contains(OPTED_IN), F.lit(True))


def text_customization_enabled(settings: Column | str) -> Column:
    """True when the first element mentioning text automation is opted in.

    The text marker is a substring of the URL-expansion marker, so a
    URL-expansion element that comes first decides this flag too.  Off
    when no element matches.
    """
    first = _first_containing(col_(settings), TEXT_CUSTOMIZATION)
    return F.coalesce(first.contains(OPTED_IN), F.lit(False))


def _first_of_type(settings: Column, kind: str) -> Column:
    objects = F.transform(_elements(settings), lambda e: F.from_json(e, _OBJECT, STRICT_JSON))
    return F.get(F.filter(objects, lambda e: e["assetAutomationType"] == kind), 0)


def url_expansion_exact(settings: Column | str) -> Column:
    """URL-expansion flag matched on the exact automation type."""
    first = _first_of_type(col_(settings), URL_EXPANSION)
    return F.when(first.isNull(), F.lit(True)).otherwise(
        F.coalesce(first["assetAutomationStatus"] == OPTED_IN, F.lit(False)))


def text_customization_exact(settings: Column | str) -> Column:
    """Text-customization flag matched on the exact automation type."""
    first = _first_of_type(col_(settings), TEXT_CUSTOMIZATION)
    return F.when(first.isNull(), F.lit(False)).otherwise(
        F.coalesce(first["assetAutomationStatus"] == OPTED_IN, F.lit(False)))

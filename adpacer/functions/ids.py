"""Normalising typed lists of account ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpacer.functions.columns import col_

TEN_DIGITS = r"^[0-9]{10}$"
DASHED = r"^[0-9]{3}-[0-9]{3}-[0-9]{4}$"


def normalize_account_ids(text: Column | str, limit: int | None = None) -> Column:
    """Comma-separated ids as ``ddd-ddd-dddd``, in order, invalid ones dropped.

    Each item is trimmed; ten digits are dashed, already dashed ids are
    kept, and anything else is dropped.  Duplicates stay.  ``limit`` keeps
    only the first ids.
    """
    items = F.transform(F.split(col_(text), ","), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    formatted = F.transform(items, lambda s: (
        F.when(s.rlike(TEN_DIGITS),
               F.concat_ws("-", F.substring(s, 1, 3), F.substring(s, 4, 3), F.substring(s, 7, 4)))
        .when(s.rlike(DASHED), s)))
    kept = F.filter(formatted, lambda s: s.isNotNull())
    if limit is not None:
        kept = F.slice(kept, 1, limit)
    return F.array_join(kept, ",")

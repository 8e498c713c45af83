"""Run parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The recommendation types the report covers: three budget types, the
# move-unused-budget type and the two bid-target types.
BUDGET_TYPES = ("CAMPAIGN_BUDGET", "FORECASTING_CAMPAIGN_BUDGET", "MARGINAL_ROI_CAMPAIGN_BUDGET")
MOVE_TYPE = "MOVE_UNUSED_BUDGET"
TARGET_TYPES = ("RAISE_TARGET_CPA", "LOWER_TARGET_ROAS")
REPORT_TYPES = BUDGET_TYPES + (MOVE_TYPE,) + TARGET_TYPES


@dataclass(frozen=True)
class Config:
    """Parameters of one daily run.

    ``as_of`` is the run day; windows are measured back from it.  The
    trailing windows (``short_window``, ``long_window``) have no upper bound,
    the custom range runs from ``as_of - custom_start`` to
    ``as_of - custom_end`` inclusive, and facts older than ``horizon`` days
    are ignored by the rolling aggregates.
    """

    as_of: dt.date
    run_ts: dt.datetime | None = None
    custom_start: int = 37
    custom_end: int = 7
    short_window: int = 7
    long_window: int = 30
    horizon: int = 100
    recommendation_max_age: int = 30
    report_types: tuple[str, ...] = REPORT_TYPES
    target_currency: str = "EUR"
    fx_keep_days: int = 30
    fx_first_lookback: int = 30
    fx_lookback: int = 3
    link_base_url: str = "https://ads.example.test"
    # Largest row count a computed side table may have before a join
    # broadcasts it; bigger tables are joined by shuffling instead.
    broadcast_row_limit: int = 1_000_000
    # Opt-in fixes.  ``exact_setting_match`` reads the automation flags by
    # exact automation type instead of by substring; ``dedupe_shards`` counts
    # an account's facts once when two manager shards deliver them.
    exact_setting_match: bool = False
    dedupe_shards: bool = False

    @property
    def run_timestamp(self) -> dt.datetime:
        """The report's run stamp as a UTC instant: 05:00 UTC on the run day unless given.

        A naive ``run_ts`` is read as UTC.
        """
        ts = self.run_ts if self.run_ts is not None else dt.datetime.combine(self.as_of, dt.time(5, 0))
        return ts if ts.tzinfo is not None else ts.replace(tzinfo=dt.timezone.utc)

    @property
    def custom_weeks(self) -> float:
        """Length of the custom range in weeks, as the projections scale it."""
        return (self.custom_start - self.custom_end) / 7

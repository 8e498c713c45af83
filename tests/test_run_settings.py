"""Session settings reach the jobs' run parameters."""

from __future__ import annotations

import pytest

from adpacer import jobs
from helpers import data_root


def test_jobs_use_the_sessions_currency_and_custom_range(spark):
    session, root = spark.newSession(), data_root("sf0.001")
    assert (jobs.run_config(session, root).target_currency, jobs.run_config(session, root).custom_start) == ("EUR", 37)
    session.conf.set(jobs.CURRENCY_CONF, "USD")
    session.conf.set(jobs.CUSTOM_START_CONF, "20")
    session.conf.set(jobs.CUSTOM_END_CONF, "6")
    cfg = jobs.daily(session, root).cfg
    assert (cfg.target_currency, cfg.custom_start, cfg.custom_end, cfg.custom_weeks) == ("USD", 20, 6, 2)
    session.conf.set(jobs.CUSTOM_END_CONF, "20")
    with pytest.raises(ValueError, match="further back"):
        jobs.run_config(session, root)

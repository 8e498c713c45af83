"""Reading families in both layouts, optional tables, landed fetch files."""

from __future__ import annotations

import datetime as dt
import os

from adpacer import jobs, schemas
from adpacer.sources.fetches import read_fetch_files
from adpacer.sources.tables import Tables, scan_load_window
from adpacer.operators import fx
from helpers import data_root

D = dt.date


def test_partitioned_family_reads_like_the_flat_file(spark, scratch):
    flat = Tables(spark, data_root("sf0.001"))["accounts"]
    flat.write.partitionBy("source_suffix", "load_date").parquet(os.path.join(scratch, "accounts"))
    part = Tables(spark, scratch)["accounts"]
    assert part.schema == schemas.ACCOUNTS
    assert part.exceptAll(flat).count() == 0 and flat.exceptAll(part).count() == 0
    recent = scan_load_window(part, D(2026, 7, 1), 30)
    assert "PartitionFilters: [isnotnull(load_date" in recent._jdf.queryExecution().executedPlan().toString()


def test_missing_optional_family_and_readiness(spark, scratch):
    t = Tables(spark, scratch)
    assert t.optional("accessible_strategies") is None
    rows = {r.source: (r.rows, r.ready) for r in jobs.source_readiness(spark, scratch).collect()}
    assert rows == {"recommendations": (0, False), "fx_rates": (0, False), "all": (0, False)}


def test_rate_table_created_empty_when_absent(spark, scratch):
    df = jobs.fx_table_state(spark, scratch)
    assert df.schema == schemas.FX_RATES and df.count() == 0
    assert jobs.fx_table_state(spark, scratch).count() == 0


def test_landed_fetch_files(spark, scratch):
    body = '[{"date": "2001-06-29", "base": "EUR", "quote": "GBP", "rate": 0.8}, {"date": "2001-06-29", "quote": "JPY", "rate": "120.5"}]'
    with open(os.path.join(scratch, "17-eur.json"), "w") as fh:
        fh.write(body)
    with open(os.path.join(scratch, "18-usd.json"), "w") as fh:
        fh.write("[]")
    batches = read_fetch_files(spark, scratch)
    assert batches.schema == schemas.FX_BATCHES
    got = sorted(tuple(r) for r in fx.fx_quote_rows(batches).collect())
    assert got == [(17, 0, "2001-06-29", "GBP", 0.8, "EUR"), (17, 1, "2001-06-29", "JPY", 120.5, "EUR")]


def test_every_family_round_trips_through_its_export_shape(spark, scratch):
    from pyspark.sql import functions as F

    from adpacer.sources.exports import REPORT_FIELDS, export_schema, flatten_report, read_export

    raw = Tables(spark, data_root("sf0.001"))
    for family, fields in REPORT_FIELDS.items():
        flat = raw[family]
        tree: dict = {}
        for path in fields:
            node = tree
            parts = path.split(".")
            for part in parts[:-1]:
                node = node.setdefault(part, {})
            node[parts[-1]] = F.col(path.replace(".", "_"))

        def build(node):
            return F.struct(*[(build(v) if isinstance(v, dict) else v).alias(k) for k, v in node.items()])

        nested = flat.select(*[(build(v) if isinstance(v, dict) else v).alias(k) for k, v in tree.items()],
                             "source_suffix", "load_date")
        path = os.path.join(scratch, family)
        nested.write.json(path)
        back = flatten_report(read_export(spark, path, export_schema(family)), fields, schema=schemas.TABLES[family])
        assert back.columns == flat.columns, family
        assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0, family

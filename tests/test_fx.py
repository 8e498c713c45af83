"""Rate fetches: parsing, every merge branch, reruns and the fetch stream."""

from __future__ import annotations

import datetime as dt
import json
import os


from adpacer import jobs, schemas
from adpacer.config import Config
from adpacer.operators import fx
from adpacer.plans.fx_refresh import apply_fetches, fetch_source
from adpacer.sources.versioned import VersionedTable
from adpacer.streaming.fx_stream import read_fetch_stream, start_fx_stream

D = dt.date
AS_OF = D(2001, 7, 1)
CFG = Config(as_of=AS_OF)


def batch(spark, rows):
    """rows: (batch_id, fetched day, currency, body elements or raw text)."""
    data = []
    for bid, day, cur, body in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        data.append((bid, dt.datetime.combine(day, dt.time(2, 5)), cur, (day - dt.timedelta(days=3)).isoformat(), text))
    return spark.createDataFrame(data, schemas.FX_BATCHES)


def rates(spark, rows):
    return spark.createDataFrame([(d, b, t, r) for d, b, t, r in rows], schemas.FX_RATES)


def state(df):
    return sorted((r.date, r.base_currency, r.target_currency, r.rate) for r in df.collect())


def q(day, quote, rate):
    return {"date": day, "base": "EUR", "quote": quote, "rate": rate}


def test_quote_rows_keep_order_and_read_rates(spark):
    b = batch(spark, [(1, AS_OF, "EUR", [q("2001-06-29", "GBP", "0.7"), q("2001-06-29", "GBP", 0.75),
                                         {"date": None, "quote": "", "rate": "n/a"}, {"quote": "USD"}]),
                      (2, AS_OF, "EUR", '[{"date": "2001-06-2'), (3, AS_OF, "EUR", "[]")])
    got = [tuple(r) for r in fx.fx_quote_rows(b).orderBy("batch_id", "position").collect()]
    assert got == [(1, 0, "2001-06-29", "GBP", 0.7, "EUR"), (1, 1, "2001-06-29", "GBP", 0.75, "EUR"),
                   (1, 2, None, "", None, "EUR"), (1, 3, None, "USD", None, "EUR")]


def test_merge_source_dedupes_and_adds_identity(spark):
    b = batch(spark, [(1, AS_OF, "EUR", [q("2001-06-29", "GBP", 0.7), q("2001-06-29", "GBP", 0.75),
                                         q("2001-06-30", "EUR", 0.9), q("2001-06-30", "JPY", 0),
                                         q("2001-06-28", "CHF", None), q("2001-06-27", "", 1.1),
                                         q("2001-02-30", "CHF", 1.0)])])
    got = sorted(tuple(r) for r in fetch_source(b).drop("batch_id").collect())
    assert got == [(D(2001, 6, 29), "EUR", "EUR", 1.0), (D(2001, 6, 29), "GBP", "EUR", 0.75),
                   (D(2001, 6, 30), "EUR", "EUR", 1.0), (D(2001, 6, 30), "JPY", "EUR", 0.0)]


def test_every_merge_branch(spark, scratch):
    current = rates(spark, [(D(2001, 6, 29), "GBP", "EUR", 0.8), (D(2001, 6, 1), "CHF", "EUR", 0.9),
                            (D(2001, 5, 31), "USD", "EUR", 1.1), (D(2001, 5, 31), "GBP", "USD", 0.7)])
    b = batch(spark, [(10, AS_OF, "EUR", [q("2001-06-29", "GBP", 0.7), q("2001-06-29", "GBP", 0.75),
                                          q("2001-05-31", "GBP", 0.6), q("2001-06-30", "JPY", 0),
                                          q("2001-06-30", "AUD", None)])])
    store = VersionedTable(spark, os.path.join(scratch, "rates"), schemas.FX_RATES)
    got = state(apply_fetches(store, current, b, CFG))
    assert got == [
        (D(2001, 5, 31), "EUR", "EUR", 1.0),      # identity for a day with a valid quote
        (D(2001, 5, 31), "GBP", "USD", 0.6),      # matched: new rate, old target kept
        (D(2001, 6, 1), "CHF", "EUR", 0.9),       # boundary day kept
        (D(2001, 6, 29), "EUR", "EUR", 1.0),
        (D(2001, 6, 29), "GBP", "EUR", 0.75),     # last quote of the day wins
        (D(2001, 6, 30), "EUR", "EUR", 1.0),
        (D(2001, 6, 30), "JPY", "EUR", 0.0),      # zero rate inserted
    ]                                             # 05-31 USD purged
    again = state(apply_fetches(store, None, b, CFG))
    assert again == got
    replay = VersionedTable(spark, os.path.join(scratch, "rates"), schemas.FX_RATES)
    assert state(apply_fetches(replay, None, b.unionByName(b), CFG)) == got


def test_empty_or_foreign_fetch_changes_nothing(spark, scratch):
    current = rates(spark, [(D(2001, 5, 1), "GBP", "EUR", 0.8)])
    for i, body in enumerate(["[]", '[{"date": "2001-06-30", "quote": "", "rate": 1}]', "not json"]):
        store = VersionedTable(spark, os.path.join(scratch, f"r{i}"), schemas.FX_RATES)
        assert state(apply_fetches(store, current, batch(spark, [(1, AS_OF, "EUR", body)]), CFG)) == state(current)
    store = VersionedTable(spark, os.path.join(scratch, "usd"), schemas.FX_RATES)
    foreign = batch(spark, [(1, AS_OF, "USD", [q("2001-06-30", "GBP", 0.7)])])
    assert state(apply_fetches(store, current, foreign, CFG)) == state(current)


def test_new_table_starts_empty(spark, scratch):
    store = VersionedTable(spark, os.path.join(scratch, "new"), schemas.FX_RATES)
    got = apply_fetches(store, None, batch(spark, [(1, AS_OF, "EUR", [q("2001-06-30", "GBP", 0.7)])]), CFG)
    assert got.schema == schemas.FX_RATES
    assert state(got) == [(D(2001, 6, 30), "EUR", "EUR", 1.0), (D(2001, 6, 30), "GBP", "EUR", 0.7)]


def brute_force(initial, fetches, target="EUR", keep=30):
    """Apply fetches one by one with plain Python dicts."""
    table = {(d, b): (t, r) for d, b, t, r in initial}
    for _, day, cur, elements in sorted(fetches):
        if cur != target:
            continue
        last = {}
        for e in elements:
            d, qt, r = e.get("date"), e.get("quote"), e.get("rate")
            try:
                dd = D.fromisoformat(d) if isinstance(d, str) and len(d) == 10 else None
            except ValueError:
                dd = None
            if dd is None or not qt or r is None:
                continue
            last[(dd, qt)] = float(r)
        if not last:
            continue
        src = {k: v for k, v in last.items() if k[1] != target}
        for dd in {k[0] for k in last}:
            src[(dd, target)] = 1.0
        cutoff = day - dt.timedelta(days=keep)
        new = {}
        for k, (t, r) in table.items():
            if k in src:
                new[k] = (t, src[k])
            elif k[0] >= cutoff:
                new[k] = (t, r)
        for k, r in src.items():
            if k not in table:
                new[k] = (target, r)
        table = new
    return sorted((k[0], k[1], t, r) for k, (t, r) in table.items())


def test_stream_matches_sequential_fold_and_survives_restart(spark, scratch):
    initial = [(D(2001, 5, 20), "GBP", "EUR", 0.8), (D(2001, 6, 20), "GBP", "USD", 0.7)]
    fetches = []
    for i in range(6):
        day = D(2001, 6, 25) + dt.timedelta(days=i * 3)
        els = [q((day - dt.timedelta(days=1)).isoformat(), "GBP", 0.8 + i / 100),
               q((day - dt.timedelta(days=2)).isoformat(), "JPY", 120 + i),
               q((day - dt.timedelta(days=1)).isoformat(), "GBP", 0.85 + i / 100)]
        fetches.append((100 + i, day, "USD" if i == 2 else "EUR", els if i != 4 else []))
    landing = os.path.join(scratch, "landing")
    for f in fetches[:4]:
        batch(spark, [f]).coalesce(1).write.mode("append").parquet(landing)
    store = VersionedTable(spark, os.path.join(scratch, "rates"), schemas.FX_RATES)
    seed = rates(spark, initial)
    checkpoint = os.path.join(scratch, "checkpoint")
    start_fx_stream(read_fetch_stream(spark, landing), store, seed, CFG, checkpoint).awaitTermination()
    assert state(store.read()) == brute_force(initial, fetches[:4])
    versions = store.commits().count()
    start_fx_stream(read_fetch_stream(spark, landing), store, seed, CFG, checkpoint).awaitTermination()
    assert store.commits().count() == versions
    for f in fetches[4:]:
        batch(spark, [f]).coalesce(1).write.mode("append").parquet(landing)
    start_fx_stream(read_fetch_stream(spark, landing), store, seed, CFG, checkpoint).awaitTermination()
    assert state(store.read()) == brute_force(initial, fetches)


def test_stream_applies_fetches_of_many_files_in_fetch_order(spark, scratch):
    """The files of a table folder may have been written in any order."""
    day = D(2001, 6, 25)
    fetches = [(100 + i, day + dt.timedelta(days=i), "EUR", [q(day.isoformat(), "GBP", 0.8 + i / 100)]) for i in range(4)]
    for f in reversed(fetches):
        batch(spark, [f]).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "fx_batches.parquet"))
    assert state(jobs.fx_stream_refresh(spark, scratch)) == brute_force([], fetches)


def test_lookback(spark):
    empty = spark.createDataFrame([], schemas.FX_RATES)
    one = rates(spark, [(D(2001, 6, 1), "GBP", "EUR", 0.8)])
    assert tuple(fx.fx_lookback(empty, CFG).first()) == (0, 30, D(2001, 6, 1))
    assert tuple(fx.fx_lookback(one, CFG).first()) == (1, 3, D(2001, 6, 28))


def test_one_pass_fold_equals_sequential_fold_on_random_fetches(spark, scratch):
    import random

    rng = random.Random(7)
    currencies = ["GBP", "USD", "JPY", "EUR"]
    for trial in range(6):
        initial = {(D(2001, 5, 1) + dt.timedelta(days=rng.randrange(70)), rng.choice(currencies[:3])):
                   (rng.choice(["EUR", "USD"]), rng.choice([0.0, 0.5, 1.25])) for _ in range(8)}
        initial_rows = [(d, c, t, r) for (d, c), (t, r) in initial.items()]
        fetches, day = [], D(2001, 6, 1)
        for i in range(rng.randrange(1, 7)):
            day = day + dt.timedelta(days=rng.choice([0, 0, 0, 3, 11]))
            els = [q((day - dt.timedelta(days=rng.randrange(0, 40))).isoformat(), rng.choice(currencies),
                     rng.choice([0.7, 0.8, 0, None, "n/a", "1.5"])) for _ in range(rng.randrange(0, 6))]
            fetches.append((10 * trial + i, day, rng.choice(["EUR", "EUR", "EUR", "USD"]), els))
        store = VersionedTable(spark, os.path.join(scratch, f"t{trial}"), schemas.FX_RATES)
        seed = rates(spark, initial_rows) if initial_rows else None
        got = state(apply_fetches(store, seed, batch(spark, fetches), CFG))
        expected = brute_force(initial_rows, [(b, d, c, [e for e in els if not (isinstance(e.get("rate"), str)
                                               and e["rate"] == "n/a")]) for b, d, c, els in fetches])
        assert got == expected, trial


def test_non_object_element_keeps_its_neighbours(spark):
    body = '[{"date": "2001-06-29", "quote": "GBP", "rate": 0.8}, 17, "text", {"date": "2001-06-29", "quote": "USD", "rate": 1.1}]'
    got = [tuple(r) for r in fx.fx_quote_rows(batch(spark, [(1, AS_OF, "EUR", body)])).orderBy("position").collect()]
    assert got == [(1, 0, "2001-06-29", "GBP", 0.8, "EUR"), (1, 1, None, None, None, "EUR"),
                   (1, 2, None, None, None, "EUR"), (1, 3, "2001-06-29", "USD", 1.1, "EUR")]

"""Column functions on small hand-built rows, including malformed ones."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from adpacer.functions import automation, ids, links
from adpacer.functions.columns import bool_text, numeric_text, ratio, segment, segment_id


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def token(text: str) -> str:
    return base64.urlsafe_b64encode(text.encode("latin-1")).decode().rstrip("=")


def test_link_id_cases(spark):
    rows = [
        (f"customers/1000000001/recommendations/{token('1000000001-987654321')}", "987654321"),
        (f"customers/1000000001/recommendations/{token('1000000001')}", "1000000001"),
        (f"customers/1000000001/recommendations/{token('ab1234')}", "1000000001"),
        ("customers/1000000001/recommendations/-__-NTU1NTU", "55555"),
        (f"customers/1000000001/recommendations/{token('12345678901234567890')}", "123456789012345"),
        ("customers/1000000001/recommendations/", "1000000001"),
        ("customers/1000000001/recommendations/M", "1000000001"),
        (f"customers/1000000001/recommendations/{token('x-0042-1000000001')}", "1000000001"),
        (f"customers/1000000001/recommendations/{token('id 55555 then 66666')}", "55555"),
    ]
    df = spark.createDataFrame(rows, "name string, expected string")
    got = df.select(links.link_id("name", segment("name", 1)).alias("got"), "expected").collect()
    assert [r.got for r in got] == [r.expected for r in got]


def test_link_id_accepts_padding_and_stray_characters(spark):
    padded = base64.urlsafe_b64encode(b"1000000001-24680").decode()
    df = spark.createDataFrame([(f"customers/1000000001/recommendations/{padded}",),
                                (f"customers/1000000001/recommendations/{padded[:4]}.{padded[4:]}",)], "name string")
    got = [r[0] for r in df.select(links.link_id("name", segment("name", 1))).collect()]
    assert got == ["24680", "24680"]


def test_deep_links_are_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("77", 5), (None, 5)], "link string, cid long")
    got = df.select(links.details_url("https://h", "link"), links.campaign_url("https://h", "cid", "link")).collect()
    assert tuple(got[0]) == ("https://h/recommendations?ocid=77&opp=100", "https://h/overview?campaignId=5&ocid=77")
    assert tuple(got[1]) == (None, None)


def test_automation_flags_cases(spark):
    url_in = '{"assetAutomationType": "FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION", "assetAutomationStatus": "OPTED_IN"}'
    url_out = '{"assetAutomationType": "FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION", "assetAutomationStatus": "OPTED_OUT"}'
    text_in = '{"assetAutomationType": "TEXT_ASSET_AUTOMATION", "assetAutomationStatus": "OPTED_IN"}'
    cases = [
        (None, True, False),
        ("[]", True, False),
        ('[{"assetAutomationType": "TEXT_ASS', True, False),
        (f"[{text_in}]", True, True),
        (f"[{url_in}]", True, True),
        (f"[{url_out}, {text_in}]", False, False),
        (f"[{text_in}, {url_out}]", False, True),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(automation.url_expansion_enabled("s"), automation.text_customization_enabled("s")).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2]) for c in cases]


def test_exact_automation_flags(spark):
    url_out = '{"assetAutomationType": "FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION", "assetAutomationStatus": "OPTED_OUT"}'
    text_in = '{"assetAutomationType": "TEXT_ASSET_AUTOMATION", "assetAutomationStatus": "OPTED_IN"}'
    cases = [(None, True, False), (f"[{url_out}, {text_in}]", False, True), (f"[{text_in}]", True, True),
             ('[{"assetAutomationType": "text_asset_automation", "assetAutomationStatus": "OPTED_IN"}]', True, False)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(automation.url_expansion_exact("s"), automation.text_customization_exact("s")).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2]) for c in cases]


def test_account_id_lists(spark):
    got = one_col(spark, [" 1234567890,abc,111-222-3333,12345", None, "", "0000000000 , 0000000000"],
                  ids.normalize_account_ids)
    assert got == ["123-456-7890,111-222-3333", None, "", "000-000-0000,000-000-0000"]
    capped = one_col(spark, [",".join(str(1000000000 + i) for i in range(9))],
                     lambda c: ids.normalize_account_ids(c, limit=7))
    assert capped[0].count(",") == 6


def test_numeric_text_and_flags(spark):
    assert one_col(spark, ["1.5", " 2 ", "1e3", "-0.25", "n/a", "1d", "NaN", "", None, ".5", "7."], numeric_text) == [
        1.5, 2.0, 1000.0, -0.25, None, None, None, None, None, 0.5, 7.0]
    assert one_col(spark, ["true", "FALSE", "True", "1", "", None, "yes"], bool_text) == [
        True, False, True, None, None, None, None]


def test_segments_and_ratio(spark):
    paths = ["customers/1/campaignBudgets/42", "customers/1/campaignBudgets/", "customers/1", None,
             "customers/1/campaignBudgets/0042", "customers/1/campaignBudgets/x1"]
    assert one_col(spark, paths, lambda c: segment_id(c, 3)) == [42, None, None, None, 42, None]
    assert one_col(spark, paths, lambda c: segment(c, 3)) == ["42", "", None, None, "0042", "x1"]
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, None, 1.5]


def test_json_text_holds_exactly_one_value(spark):
    """Trailing text, single quotes and, for arrays, lone objects count as unparsable."""
    from adpacer.functions.payloads import TARGET_SCHEMA, json_elements, parse_json

    good = '{"recommendedTargetMultiplier": "1.5"}'
    texts = [good, f" {good} ", f"{good} x", f"{good}, {good}", good.replace('"', "'"), f"[{good}]", "[]", "[1, 2", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(parse_json("t", TARGET_SCHEMA)["recommendedTargetMultiplier"].alias("v"),
                     F.size(json_elements("t")).alias("n"), automation.url_expansion_exact("t").alias("flag")).orderBy("i").collect()
    assert [r.v for r in rows[:5]] == ["1.5", "1.5", None, None, None]
    assert [r.n for r in rows] == [None, None, None, None, None, 1, 0, None, None]
    lone = '{"assetAutomationType": "FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION", "assetAutomationStatus": "OPTED_OUT"}'
    flags = spark.createDataFrame([(lone,), (f"[{lone}]",)], "t string").select(automation.url_expansion_exact("t")).collect()
    assert [r[0] for r in flags] == [True, False]


def test_json_text_is_read_whole_or_not_at_all(spark):
    """Made-up bodies: white space around an array is fine, anything else beside it is not."""
    from adpacer.functions.payloads import json_elements, target_multiplier

    arrays = {'\n\t[{"a": 1}, 2]\r\n ': 2, '[]': 0, '[1] junk': None, '[1]]': None, '[1], [2]': None, '{"a": 1}': None, '"[1]"': None,
              '[1': None, '': None, None: None, '["]", ",\\"end\\"]"]': 2}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(arrays)], "i int, t string")
    got = {r.i: r.n for r in rows.select("i", F.when(json_elements("t").isNotNull(), F.size(json_elements("t"))).alias("n")).collect()}
    assert got == dict(enumerate(arrays.values()))
    payloads = {' {"recommendedTargetMultiplier":"1.2"}\n': 1.2, '{"recommendedTargetMultiplier":"1.2"}] junk': None,
                '{"recommendedTargetMultiplier":1.2} {}': None}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(payloads)], "i int, t string")
    assert {r.i: r.m for r in rows.select("i", target_multiplier("t").alias("m")).collect()} == dict(enumerate(payloads.values()))

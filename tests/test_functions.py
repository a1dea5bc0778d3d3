"""Column functions: id lists, durations, URL matching, change formulas and grades."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from webdelta.functions.change import (
    abs_change_pct, goal_change_pct, is_significant, metric_change_pct, severity,
)
from webdelta.functions.parsing import (
    id_list_length, matches_at_start, parse_duration, parse_id_list,
)
from webdelta.functions.text import metric_label

# Id-list texts made up for the test, including deliberately broken ones.
ID_CASES = [
    ("[1,2]", [1, 2]), ('["1","2"]', [1, 2]), ("[1, 2 ]", [1, 2]), ("[]", []),
    ("[9223372036854775807]", [9223372036854775807]),
    ('["x"]', [None]), ("[null]", [None]), ("[-1]", [None]), ('["1.5"]', [None]),
    ("[1.5]", [None]), ("[9223372036854775808]", [None]), ("[18446744073709551616]", [None]),
    ('["007"]', [7]), ("[[1],2]", [None, 2]),
    (None, None), ("", None), ("[1,", None), ("5", None), ('{"a":1}', None),
]


def test_parse_id_list(spark):
    df = spark.createDataFrame([(t,) for t, _ in ID_CASES], "t string")
    got = df.select(parse_id_list("t").alias("ids"), id_list_length("t").alias("n")).collect()
    for (text, want), row in zip(ID_CASES, got):
        assert row.ids == want, text
        assert row.n == (None if want is None else len(want)), text


def test_parse_duration(spark):
    # Duration texts made up for the test, including malformed ones.
    cases = [("12", 12.0), ("12.5", 12.5), ("-3", -3.0), ("+4.25", 4.25), ("n/a", None),
             ("", None), (None, None), (" 5", None), ("5 ", None), ("1e3", None), ("12.", None)]
    df = spark.createDataFrame(cases, "t string, want double")
    for row in df.select("want", parse_duration("t").alias("got")).collect():
        assert row.got == row.want


def test_site_url_match(spark):
    pattern = r"^https?://(www[.])?shop[.]example"
    # URLs made up for the test.
    cases = [("https://shop.example/a", True), ("http://www.shop.example", True),
             ("https://shop.example.mirror.test/x", True),  # the pattern's end is open
             ("HTTPS://shop.example/a", False), ("https://Shop.example", False),
             ("ftp://shop.example", False), (None, False), ("x https://shop.example", False)]
    df = spark.createDataFrame(cases, "u string, want boolean")
    for row in df.select("want", matches_at_start("u", pattern).alias("got")).collect():
        assert row.got == row.want


# (a, b, metric change, goal change, abs change, significant by metric change, severity)
BOUNDARIES = [
    (10.0, 12.0, 20.0, 20.0, 20.0, False, "minor"),
    (10.0, 13.0, 30.0, 30.0, 30.0, True, "serious"),
    (1.0, 1.3, 30.000000000000004, 30.000000000000004, 30.0, True, "serious"),
    (10.0, 17.0, 70.0, 70.0, 70.0, True, "serious"),
    (10.0, 0.0, -100.0, -100.0, 100.0, True, "critical"),
    (-10.0, -5.0, 50.0, -50.0, 50.0, True, "serious"),
    (0.0, 5.0, 100.0, 100.0, None, True, None),
    (0.0, 0.0, 0.0, 100.0, None, False, None),
    (None, 5.0, None, None, None, False, None),
    (float("nan"), 5.0, None, None, None, False, None),
]


def test_change_formulas(spark):
    df = spark.createDataFrame([(a, b) for a, b, *_ in BOUNDARIES], "a double, b double")
    a, b = F.col("a"), F.col("b")
    size = abs_change_pct(a, b)
    got = df.select(metric_change_pct(a, b).alias("m"), goal_change_pct(a, b).alias("g"),
                    size.alias("s"), is_significant(metric_change_pct(a, b)).alias("sig"),
                    severity(size).alias("sev")).collect()
    for case, row in zip(BOUNDARIES, got):
        _, _, m, g, s, sig, sev = case
        assert (row.m, row.g, row.sig, row.sev) == (m, g, sig, sev), case
        assert row.s == (pytest.approx(s) if s is not None else None), case


def test_metric_label(spark):
    df = spark.createDataFrame([("visits_depth_2plus",), ("bounce_rate",)], "m string")
    assert [r.l for r in df.select(metric_label(F.col("m")).alias("l")).collect()] == [
        "Visits Depth 2plus", "Bounce Rate"]


def test_normal_tail_agrees_with_the_error_function(spark):
    import math

    from webdelta.functions.stats import normal_two_sided_p
    rows = spark.createDataFrame([(z / 10,) for z in range(-90, 91)] + [(0.0,), (None,)], "z double")
    for z, p in rows.select("z", normal_two_sided_p(rows.z)).collect():
        if z is None:
            assert p is None
        else:
            assert math.isclose(p, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-10), z

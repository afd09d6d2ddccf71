"""Percentage change, rounding, display text and request resolution."""

import datetime as dt


from staysight.functions.numbers import change_text, peso_text, rounded_change
from staysight.plans.requests import resolve_requests
from staysight.schema import REPORT_REQUEST

CHANGES = [
    (5, 0, 100.0, "100%"), (-5, 0, 0.0, "0%"), (10, 5, 100.0, "100.0%"), (-1, -2, 50.0, "50.0%"),
    (17, 16, 6.2, "6.2%"), (7, 2000, -99.7, "-99.7%"), (9999, 10000, -0.0, "-0.0%"), (None, 5, 0.0, "0%"),
]


def test_percentage_change_and_text(spark):
    df = spark.createDataFrame([(c, p) for c, p, _, _ in CHANGES], "cur long, prev long")
    got = df.select(rounded_change("cur", "prev").alias("x"), change_text("cur", "prev").alias("t")).collect()
    for (c, p, x, t), r in zip(CHANGES, got):
        assert r["x"] == x and str(r["x"]) == str(x), (c, p)
        assert r["t"] == t, (c, p)


def test_rounding_follows_the_binary_value(spark):
    import random
    rnd = random.Random(7)
    pairs = [(rnd.randint(-3000, 3000), rnd.randint(-3000, 3000)) for _ in range(3000)]
    pairs = [(c, p) for c, p in pairs if p != 0]
    df = spark.createDataFrame(pairs, "cur long, prev long")
    got = [r[0] for r in df.select(rounded_change("cur", "prev")).collect()]
    want = [round((c - p) / abs(p) * 100, 1) for c, p in pairs]
    assert got == want


def test_currency_text(spark):
    df = spark.createDataFrame([(0.0,), (-1234.5,), (2.675,), (1234567.891,)], "x double")
    assert [r[0] for r in df.select(peso_text("x")).collect()] == [
        "₱0.00", "₱-1,234.50", "₱2.67", "₱1,234,567.89"]


def _resolve(spark, rows):
    df = spark.createDataFrame([(i, dt.datetime(2024, 3, 3, 12), *r) for i, r in enumerate(rows)], REPORT_REQUEST)
    return {r["request_id"]: r for r in resolve_requests(df).collect()}


def test_request_windows(spark):
    d = dt.date
    got = _resolve(spark, [
        (None, None, None, None),
        ("2023-12-15", "2024-1-5", "monthly", None),
        ("2020-01-01", "2020-01-31", "daily", "pdf"),
        ("2020-01-01", "2020-01-31", "Monthly", ""),
        ("2024-02-30", None, None, None),
        ("2024-02-20", "2024-02-10", None, None),
        ("2024-02-01", "2024-02-29", None, "csv"),
        ("", "", "weekly", "excel"),
        ("2024-01- 5", "２０２４-01-10", None, None),
        (" 2024-01-05", None, None, None),
        ("2024-01-05 10:00", None, None, None),
        ("1" * 300, None, None, None),
    ])
    assert (got[0]["view"], got[0]["window_start"], got[0]["window_end"]) == ("monthly", d(2024, 2, 1), d(2024, 3, 31))
    assert (got[0]["prev_start"], got[0]["prev_end"], got[0]["output"]) == (d(2023, 12, 3), d(2024, 1, 31), "json")
    assert (got[1]["window_start"], got[1]["window_end"]) == (d(2023, 12, 1), d(2024, 1, 31))
    assert (got[2]["view"], got[2]["window_start"], got[2]["window_end"], got[2]["output"]) == (
        "daily", d(2024, 2, 26), d(2024, 3, 3), "pdf")
    assert (got[3]["view"], got[3]["window_start"], got[3]["output"]) == ("daily", d(2024, 2, 26), "json")
    assert got[4]["error"] == "invalid_date" and got[4]["window_start"] is None
    assert got[5]["error"] == "start_after_end"
    assert got[6]["error"] == "unsupported_export" and got[6]["window_start"] == d(2024, 2, 1)
    assert got[7]["error"] is None and got[7]["view"] == "daily" and got[7]["output"] == "excel"
    for i in (8, 9, 10, 11):
        assert got[i]["error"] == "invalid_date", i

from decimal import Decimal

from pyspark.sql import functions as F

from vendora.functions import half_up_div, is_blank, parse_decimal, parse_iso_date, parse_whole


def test_decimal_text_forms(spark):
    texts = ["1234.50", " 12", "2.0", "1e2", "abc", "NaN", "1,5", "", "N/A", " 99.90 ", "1.299,90",
             "12.345", "-0.005", None, "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict((r.t, r.v) for r in df.select("t", parse_decimal("t").alias("v")).collect())
    assert got["1234.50"] == Decimal("1234.50")
    assert got[" 12"] == Decimal("12.00")
    assert got["2.0"] == Decimal("2.00")
    assert got["1e2"] == Decimal("100.00")
    assert got["12.345"] == Decimal("12.35")
    assert got["-0.005"] == Decimal("-0.01")
    assert got[" 99.90 "] == Decimal("99.90")
    for bad in ["abc", "NaN", "1,5", "", "N/A", "1.299,90", None, "99999999999"]:
        assert got[bad] is None, bad


def test_whole_numbers(spark):
    df = spark.createDataFrame([("3",), ("2.0",), ("1e2",), ("2.5",), ("x",), (None,)], "t string")
    got = [r.v for r in df.select(parse_whole("t").alias("v")).collect()]
    assert got == [3, 2, 100, None, None, None]


def test_iso_dates(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("2024-13-01",), ("31/12/2023",), ("",),
                                (None,), ("2024-1-05",)], "t string")
    got = [r.v for r in df.select(parse_iso_date("t").cast("string").alias("v")).collect()]
    assert got == ["2024-02-29", None, None, None, None, None, None]


def test_half_up_division_is_exact(spark):
    rows = [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3), (Decimal("20.00"), 3),
            (Decimal("1.00"), 0), (Decimal("123456789012.34"), 7)]
    df = spark.createDataFrame(rows, "s decimal(20,2), n long")
    got = [r.v for r in df.select(half_up_div("s", "n").alias("v")).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33"), Decimal("6.67"), None,
                   Decimal("17636684144.62")]


def test_blank_text(spark):
    df = spark.createDataFrame([("",), (" ",), ("\t\n",), ("a",), (None,)], "t string")
    assert [r.b for r in df.select(is_blank("t").alias("b")).collect()] == [True, True, True, False, False]


def test_no_python_udfs_in_parsing_plan(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("t"))
    plan = df.select(parse_decimal("t"), parse_whole("t"), parse_iso_date("t"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookup_join_matches_plain_join(spark):
    from vendora.operators.joins import heavy_keys, lookup_join
    facts = spark.createDataFrame([(i, "HOT" if i % 3 else f"K{i % 7}") for i in range(60)] + [(99, None), (98, "ZZ")],
                                  "id int, k string")
    dim = spark.createDataFrame([("HOT", 1), ("K0", 2), ("K3", 3), ("K5", None)], "k string, v int")
    hot = heavy_keys(facts, "k", 0.3)
    assert hot == ["HOT"]
    for how in ("left", "inner"):
        want = sorted(facts.join(dim, "k", how).select("id", "k", "v").collect())
        got = sorted(lookup_join(facts, dim, "k", hot, how).select("id", "k", "v").collect())
        assert got == want


def test_columns_of_hot_keys_are_added_after_the_shuffle(spark):
    from vendora.operators.joins import lookup_join
    facts = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    dim = spark.createDataFrame([("a", "A"), ("b", "B")], "k string, v string")
    joined = lookup_join(facts, dim, "k", ["a"])
    assert sorted(map(tuple, joined.collect())) == [("a", 1, "A"), ("b", 2, "B")]
    joins = [line for line in joined._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert ["__hot_key" in line for line in joins] == [True, False]

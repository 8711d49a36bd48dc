"""Small hand-built inputs (including odd rows) against brute-force Python versions."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cargolens.functions.dates import parse_upload_date, days_between_floor, parse_date
from cargolens.functions.numeric import minmax_scaled, round_half_even
from cargolens.functions.ordered import dense_rank_by, exact_quantiles, global_row_number, keyed_prefix
from cargolens.functions.text import clean_title, squish
from cargolens.session import materialise


def test_title_case_matches_python_title(spark):
    # made-up place names with odd spacing, apostrophes and digits
    words = ["o'brien  street", "  NEW   york ", "2nd avenue", "mc-donald's", "élan vital", "", None, "a\tb"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(clean_title("s")).collect()]
    want = [None if w is None else " ".join(w.split()).title() for w in words]
    assert got == want


def test_squish_collapses_unicode_space(spark):
    df = spark.createDataFrame([("  Galholt   Yard ",), ("x y",)], "s string")
    assert [r[0] for r in df.select(squish("s")).collect()] == ["Galholt Yard", "x y"]


def test_parse_date_formats_and_junk(spark):
    vals = ["2023-01-05", "2023-01-05 13:45:10", "5/19/2024", "12/31/2024", "2023-02-30", "13/45/2024",
            "TBD", "n/a", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_date("s").cast("string")).collect()]
    assert got[:4] == ["2023-01-05 00:00:00", "2023-01-05 13:45:10", "2024-05-19 00:00:00", "2024-12-31 00:00:00"]
    assert got[4:] == [None] * 6


def test_lead_time_floors_partial_days(spark):
    df = spark.createDataFrame([("2024-01-02 12:00:00", "2024-01-02 00:00:00"),
                                ("2024-01-01 00:00:00", "2024-01-02 23:59:59")], "a string, b string")
    got = [r[0] for r in df.select(days_between_floor(parse_date("a"), parse_date("b"))).collect()]
    assert got == [-1, 1]


def test_round_half_even_like_numpy(spark):
    xs = [0.25, 0.35, 12.45, -0.25, 99.95, 1.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 1)).collect()]
    assert got == [float(np.round(x, 1)) for x in xs]


def test_minmax_constant_column_is_one(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (None,)], "x double")
    assert [r[0] for r in minmax_scaled(df, ["x"]).select("mm_x").collect()] == [1.0] * 4


def test_minmax_scales_and_keeps_null(spark):
    df = spark.createDataFrame([(2.0,), (10.0,), (None,)], "x double")
    got = sorted([r[0] for r in minmax_scaled(df, ["x"]).select("mm_x").collect()], key=lambda v: (v is None, v))
    assert got == [0.0, 1.0, None]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [(k, int(v)) for k in ["a", "b", "c"] for v in rng.integers(0, 20, size=int(rng.integers(1, 40)))]
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "k string, v bigint")
    for many in (False, True):
        got = {r["k"]: (r["q50"], r["q05"], r["q95"])
               for r in exact_quantiles(df, ["k"], "v", {"q50": 0.5, "q05": 0.05, "q95": 0.95}, many).collect()}
        for k in ["a", "b", "c"]:
            vals = [v for kk, v in rows if kk == k and v is not None]
            want = tuple(float(np.quantile(vals, q)) for q in (0.5, 0.05, 0.95))
            assert np.allclose(got[k], want), (k, got[k], want)


def test_keyed_prefix_matches_cumsum_with_hot_key(spark):
    # one key holds most rows; the result must equal a per-key cumulative sum
    rows = [("hot", i, i % 7) for i in range(300)] + [("cold", i, 1) for i in range(5)] + [(None, 1, 4)]
    df = spark.createDataFrame(rows, "k string, t int, v bigint")
    got = keyed_prefix(df, ["k"], [F.col("t")], sums=["v"], n_parts=6).select("k", "t", "_idx", "_cum_v").collect()
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["t"])
    pdf["k"] = pdf["k"].fillna("<null>")
    pdf["idx"] = pdf.groupby("k").cumcount() + 1
    pdf["cum"] = pdf.groupby("k")["v"].cumsum()
    want = {(k, t): (i, c) for k, t, i, c in pdf[["k", "t", "idx", "cum"]].itertuples(index=False)}
    assert len(got) == len(rows)
    for r in got:
        assert want[(r["k"] or "<null>", r["t"])] == (r["_idx"], r["_cum_v"])


def test_global_ranks(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", 3.0), ("d", 2.0)], "n string, x double")
    rn = {r["n"]: r["row_number"] for r in global_row_number(df, [F.col("x"), F.col("n")]).collect()}
    assert rn == {"b": 1, "d": 2, "a": 3, "c": 4}
    dr = {r["n"]: r["dense_rank"] for r in dense_rank_by(df, "x").collect()}
    assert dr == {"b": 1, "d": 2, "a": 3, "c": 3}


def test_upload_dates_may_spell_the_month(spark):
    rows = spark.createDataFrame([("23-Aug-2022",), ("5-JAN-2021",), ("2022-08-23",), ("31-Feb-2022",), ("soon",)], "d string")
    got = [r[0] and str(r[0])[:10] for r in rows.select(parse_upload_date("d")).collect()]
    assert got == ["2022-08-23", "2021-01-05", "2022-08-23", None, None]


def test_written_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    kept = lambda: {f for f in files.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = kept()
    rows = materialise(spark.range(50_000).repartition(5, "id"), "rows")
    for _ in range(50):
        if kept() <= before:
            break
        time.sleep(0.1)
    assert kept() <= before and rows.count() == 50_000

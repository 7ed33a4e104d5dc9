"""Randomised checks of the rounding rules and the gate split."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import raw_frame, raw_row
from tripline.functions.numeric import round_double
from tripline.operators.gates import clean_trips, rejected_trips


def _expected(x: float, places: int) -> Decimal:
    """15 significant digits, then half away from zero, as a SQL numeric cast does."""
    q = Decimal(1).scaleb(-places)
    return Decimal("%.15g" % x).quantize(q, rounding=ROUND_HALF_UP)


doubles = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-10**7, max_value=10**7).map(lambda i: i / 1000),
    st.tuples(st.integers(1, 10_000), st.integers(1, 14_400)).map(lambda t: t[0] / 100 / (t[1] / 3600)),
)


@settings(max_examples=30, deadline=None)
@given(xs=st.lists(doubles, min_size=1, max_size=40))
def test_round_double_matches_decimal_arithmetic(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r[0] for r in df.select(round_double(F.col("x"), 2).cast("decimal(20,2)")).collect()]
    assert got == [_expected(x, 2) for x in xs]


row_st = st.tuples(
    st.one_of(st.integers(-100, 20_000), st.floats(0, 15_000, allow_nan=False)),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-1, 200)),
    st.one_of(st.none(), st.integers(-2, 300)),
    st.one_of(st.none(), st.integers(-2, 300)),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-50, 500)),
    st.booleans(),
)


@settings(max_examples=15, deadline=None)
@given(specs=st.lists(row_st, min_size=1, max_size=30))
def test_gates_split_raw_rows_and_clean_rows_obey_them(spark, specs):
    rows = []
    for seconds, miles, pu, do, total, has_pickup in specs:
        r = raw_row(seconds=seconds, miles=miles, pu=pu, do=do, total=total)
        if not has_pickup:
            r["tpep_pickup_datetime"] = None
        rows.append(r)
    raw = raw_frame(spark, rows)
    clean = clean_trips(raw).collect()
    assert len(clean) + rejected_trips(raw).count() == len(rows)
    for c in clean:
        seconds = (c.dropoff_ts - c.pickup_ts).total_seconds()
        assert 60 <= seconds <= 14_400
        assert 1 <= c.pu_location_id <= 265 and 1 <= c.do_location_id <= 265
        assert c.total_amount >= 0 and c.avg_speed_mph <= Decimal("90.00")


def test_round_double_near_midpoints(spark):
    xs = [0.285, 1.005, -1.005, 2.675, 1.115, 0.125, 0.375, -0.125, 12.344999999999999, 12.345000000000001,
          99999.995, (0.01 + 0.06) / 2, 0.1 + 0.2, 1e-9, -0.0, 4.35, 8.675, 1234567.125]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_double(F.col("x"), 2)).collect()]
    assert got == [_expected(x, 2) for x in xs]
    got1 = [r[0] for r in df.select(round_double(F.col("x"), 1)).collect()]
    assert got1 == [_expected(x, 1) for x in xs]

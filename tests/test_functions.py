"""Scalar functions on hand-typed values, including the dirty forms seen in the sources."""

import datetime as dt

from pyspark.sql import functions as F

from callfunnel.functions.dates import (
    month_index, parse_day, period_label, service_month, window_start, window_start_month,
    window_start_period,
)
from callfunnel.functions.numbers import parse_decimal, parse_local_decimal, truncated_count
from callfunnel.functions.text import canonical_campaign, normalize_key, normalize_label
from callfunnel.operators.conform import bind_ledger_columns


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_canonical_campaign(spark):
    df = one_column(spark, [" tc   titular ", "pago flexible", "otro", "Avance Externo", None])
    got = [r[0] for r in df.select(canonical_campaign(F.col("v"))).collect()]
    assert got == ["TDC TITULAR", "REFINANCIAMIENTO", "OTRO", "AVANCE", None]


def test_truncated_count(spark):
    df = one_column(spark, ["12.7", "-12.7", "1,5", "NaN", "1d", None, " 47 ", " 12.9\t",
                            "", ".5", "-0.5", "+3"])
    got = [r[0] for r in df.select(truncated_count(F.col("v"))).collect()]
    assert got == [12, -12, 0, 0, 0, 0, 47, 12, 0, 0, 0, 3]


def test_normalize_key_and_label(spark):
    df = one_column(spark, ["  ej0001 ", None, "\tEJ0002　"])
    assert [r[0] for r in df.select(normalize_key(F.col("v"))).collect()] == \
        ["EJ0001", "NAN", "EJ0002"]
    df = one_column(spark, [" tc \t adicional ", None])
    assert [r[0] for r in df.select(normalize_label(F.col("v"))).collect()] == \
        ["TC ADICIONAL", None]


def test_period_label(spark):
    df = one_column(spark, [202601, 202512, 202513, 202500], "int")
    assert [r[0] for r in df.select(period_label(F.col("v"))).collect()] == \
        ["ENE-26", "DIC-25", None, None]


def test_service_month(spark):
    df = spark.createDataFrame([("3.- Marzo", 2026), ("Marzo", 2026), ("13", 2026),
                                ("0", 2026), (" 07 ", 2025), ("5", None), (None, 2025)],
                               "m string, y int")
    got = [r[0] for r in df.select(service_month(F.col("m"), F.col("y"))).collect()]
    assert got == ["2026-03", None, "2026-13", None, "2025-07", None, None]


def test_parse_day(spark):
    df = one_column(spark, ["2025-03-01", "2025-03-01 00:00:00", "2025-02-30", "31/12/2025",
                            "N/D", "", None])
    got = [r[0] for r in df.select(parse_day(F.col("v"))).collect()]
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 3, 1), None, None, None, None, None]


def test_rate_numbers(spark):
    df = one_column(spark, ["40763.26", "40.844,79", "40.844", "NaN", "", " 38123.45 "])
    got = df.select(F.coalesce(parse_decimal(F.col("v")), parse_local_decimal(F.col("v")))) \
        .collect()
    assert [r[0] for r in got] == [40763.26, 40844.79, 40.844, None, None, 38123.45]


def test_month_index_gaps(spark):
    df = one_column(spark, ["2025-12", "2026-01", "2025-13"])
    got = [r[0] for r in df.select(month_index(F.col("v"))).collect()]
    assert got[1] - got[0] == 1 and got[2] is None


def test_windows():
    assert window_start("2026-03-18") == dt.date(2025, 3, 1)
    assert window_start_period("2026-01-05") == 202501
    assert window_start_month(dt.date(2026, 3, 18)) == "2025-03"


def test_ledger_binding_rules():
    columns = ["FECHA", "PAGO FLEXIBLE Nro. Op.", "AVANCE EXTERNO Nro. Op.",
               "AVANCE EXTERNO Monto MM$", "SEGUROS DESGRAVAMEN AVANCE Nro. Op.", "TC TITULAR"]
    binding = bind_ledger_columns(columns)
    assert binding["av_o"] == "PAGO FLEXIBLE Nro. Op."
    assert binding["pf_o"] == "PAGO FLEXIBLE Nro. Op."
    assert binding["av_m"] == "AVANCE EXTERNO Monto MM$"
    assert binding["seg_o"] == "SEGUROS DESGRAVAMEN AVANCE Nro. Op."
    assert binding["tc_t"] == "TC TITULAR"
    assert binding["tsys"] is None


def test_ledger_binding_of_source(spark, sf01):
    from callfunnel.plans import queries
    got = dict(queries.ledger_column_binding(spark, sf01).collect())
    assert got == {"av_o": "avance_externo_nro_op", "av_m": "avance_externo_monto_mm",
                   "seg_o": "seguros_desgravamen_avance_nro_op", "pf_o": "pago_flexible_nro_op",
                   "pf_m": "pago_flexible_monto_mm", "pz_o": "plan_zero_nro_op",
                   "per": "per_nro_op", "tc_t": "tc_titular", "tc_a": "tc_adicional",
                   "tc_d": "tc_digital", "tsys": "tc_tsys"}

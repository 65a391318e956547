"""Data-quality reports over raw rows and per-file verdicts.

All are grouped aggregations with map-side partial combination, so a report
or a group of copies holding a large share of all rows stays spread over many
tasks until its few partial rows shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstock import rules as R
from coldstock import schemas
from coldstock.functions.dates import day_first_date, update_date
from coldstock.functions.text import box_count, has_code, number, strip
from coldstock.rules import DEFAULT_RULES, Rules


def rows_without_code(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per report: all rows, and rows dropped for lacking a product code."""
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(~has_code("codigo", rules)).alias("filas_sin_codigo"),
    )


def report_quality_profile(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per report: rows, and cells that are missing or cannot be parsed."""

    def invalid(raw: str, parsed):
        return F.count_if(F.col(raw).isNotNull() & parsed.isNull())

    def blank(raw: str):
        t = strip(raw)
        return F.count_if(t.isNull() | (t == ""))

    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(~has_code("codigo", rules)).alias("sin_codigo"),
        invalid("cantidad", box_count("cantidad")).alias("cajas_invalidas"),
        invalid("peso_kg", number("peso_kg")).alias("peso_invalido"),
        invalid("fecha_caducidad", day_first_date("fecha_caducidad")).alias("caducidad_invalida"),
        invalid("fecha_fabricacion", day_first_date("fecha_fabricacion")).alias("fabricacion_invalida"),
        blank("ubicacion").alias("ubicacion_nula"),
        blank("empresa").alias("cliente_nulo"),
    )


def duplicate_stock_lines(rows: DataFrame) -> DataFrame:
    """Lines typed more than once in one report: equal raw cells, nulls equal.

    Cells are compared by a digest of them all, so that only it is shuffled and not the cells. Each
    cell goes in with its length, which keeps apart cells that read alike when joined, and nulls.
    """
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in schemas.RAW_CELLS]
    return (
        rows.groupBy("source_file", "codigo", F.unhex(F.md5(F.concat(*cells))).alias("_celdas"))
        .agg(F.min("sheet_row").alias("primera_fila"), F.count(F.lit(1)).alias("copias"))
        .filter(F.col("copias") >= 2)
        .select("source_file", "primera_fila", "copias", "codigo")
    )


def stale_update_lines(stamped_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per winning report: kept lines older than the cut-off, or with no update time.

    ``stamped_rows`` are the winners' raw rows carrying ``fecha_corte``.
    """
    kept = stamped_rows.filter(has_code("codigo", rules))
    upd = update_date("fecha_actualizacion")
    return kept.groupBy("source_file", "fecha_corte").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(upd < F.col("fecha_corte")).alias("desactualizadas"),
        F.count_if(upd.isNull()).alias("sin_fecha"),
    )


def report_arrival_lag(discovered: DataFrame, cutoffs: DataFrame, late_days: int = 7) -> DataFrame:
    """Days between a report's cut-off and its arrival; late when above the threshold."""
    dated = cutoffs.filter(F.col("fecha_corte").isNotNull()).select("path", "fecha_corte")
    joined = discovered.select("path", "source_file", "landed_at").join(dated, "path")
    dias = F.datediff(F.to_date("landed_at"), F.col("fecha_corte")).cast("int")
    return joined.select(
        "path", "source_file", "fecha_corte", "landed_at", dias.alias("dias_retraso"),
        (dias > late_days).alias("tardio"),
    )


def superseded_reports(verdicts: DataFrame, winners: DataFrame) -> DataFrame:
    """Accepted reports whose cut-off a later-named accepted report won."""
    accepted = verdicts.filter(F.col("estado") == R.PROCESSED).select(
        "source_file", "fecha_corte", F.col("filas_con_codigo").alias("filas")
    )
    won = winners.select("fecha_corte", F.col("source_file").alias("ganador")).join(
        accepted.select(F.col("source_file").alias("ganador"),
                        F.col("filas").alias("filas_ganador")), "ganador"
    )
    return accepted.join(won, "fecha_corte").filter(F.col("source_file") != F.col("ganador")).select(
        "source_file", "fecha_corte", "ganador", "filas", "filas_ganador"
    )

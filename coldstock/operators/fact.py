"""Periodic snapshot fact: one row per pallet line of each cut-off's winning report.

Line numbering must follow sheet order inside a report, and a single report
may hold a large share of all rows. Rather than one window over a whole
report, kept rows are counted per ``(source_file, bucket)`` of sheet rows; a
running sum over those small counts gives each bucket's offset, and the row
number is the offset plus a window over one bucket. Each window partition is
therefore at most one bucket of sheet rows, whatever the report's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldstock import schemas
from coldstock.functions import classify as C
from coldstock.operators.validation import row_bucket
from coldstock.rules import DEFAULT_RULES, Rules


def bucket_offsets(kept_counts: DataFrame) -> DataFrame:
    """Kept rows before each bucket of a report: ``source_file, bucket, offset``.

    ``kept_counts`` holds ``source_file, bucket, filas_con_codigo``, one row per
    bucket, so the window runs over bucket counts, never over rows.
    """
    before = Window.partitionBy("source_file").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return kept_counts.select(
        "source_file",
        "bucket",
        F.coalesce(F.sum("filas_con_codigo").over(before), F.lit(0)).cast("long").alias("offset"),
    )


def number_lines(clean: DataFrame, kept_counts: DataFrame) -> DataFrame:
    """Add ``source_row_num``: 1 + the line's position among its report's kept rows.

    One hash exchange on (report, bucket) serves both the offsets join and the
    window, and each window partition holds at most one bucket of sheet rows.
    """
    offsets = bucket_offsets(kept_counts)
    in_bucket = Window.partitionBy("source_file", "bucket").orderBy("sheet_row")
    return (
        clean.withColumn("bucket", row_bucket())
        .join(offsets, ["source_file", "bucket"])
        .withColumn("source_row_num", F.row_number().over(in_bucket) + F.col("offset") + 1)
        .drop("bucket", "offset")
    )


def snapshot_row_id(fecha_corte: str, source_file: str, source_row_num: str):
    """Lower-case hex SHA-1 of 'yyyy-MM-dd|file|row number' in UTF-8."""
    text = F.concat_ws(
        "|",
        F.date_format(fecha_corte, "yyyy-MM-dd"),
        F.col(source_file),
        F.col(source_row_num).cast("string"),
    )
    return F.sha1(F.encode(text, "UTF-8"))


def stock_lines(clean: DataFrame, rules: Rules = DEFAULT_RULES, *more: str) -> DataFrame:
    """Clean lines with their keys, groups, measure and report, and the columns named in ``more``.

    This is the fact without line numbers, which totals and dimensions do not need.
    """
    staged = clean.select(
        *schemas.CLEAN_NAMES,
        F.date_format("fecha_corte", "yyyyMMdd").alias("fecha_key"),
        F.upper("cliente").alias("cliente_key"),
        F.upper("codigo").alias("producto_key"),
        C.slot_key("camara", "rack", "nivel", "posicion", rules).alias("ubicacion_key"),
        C.warehouse_group("almacen", rules).alias("almacen_grupo"),
        "source_file",
        *more,
    )
    return staged.select(
        *schemas.CLEAN_NAMES,
        "fecha_key",
        "cliente_key",
        "producto_key",
        "ubicacion_key",
        "almacen_grupo",
        C.location_type("ubicacion_key", "camara", "almacen", rules).alias("tipo_ubicacion"),
        F.lit(1).cast("long").alias("pallets"),
        "source_file",
        *more,
    )


def add_keys(numbered: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ten fact columns after the clean ones: keys, groups, measure and lineage."""
    return stock_lines(numbered, rules, "source_row_num").withColumns({
        "source_row_num": F.col("source_row_num").cast("long"),
        "snapshot_row_id": snapshot_row_id("fecha_corte", "source_file", "source_row_num"),
    })


def location_keys(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Slot key and location type of each clean line."""
    staged = clean.select(
        "source_file",
        "sheet_row",
        "camara",
        "almacen",
        C.slot_key("camara", "rack", "nivel", "posicion", rules).alias("ubicacion_key"),
    )
    return staged.select(
        "source_file",
        "sheet_row",
        "ubicacion_key",
        C.location_type("ubicacion_key", "camara", "almacen", rules).alias("tipo_ubicacion"),
    )


def empty_fact(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.FACT)

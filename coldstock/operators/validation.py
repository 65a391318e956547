"""Whole-file gates: every report is accepted or rejected as a whole.

All files are checked at once. Row-level facts (first valid update date,
negative cells, fractional numbers, kept rows) are folded per
``(source_file, row bucket)`` with map-side partial aggregation and then per
file, so a report holding a large share of all rows never lands in one task.
The small per-file result drives an ordered ``when`` chain: the first failing
gate decides the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstock import rules as R
from coldstock.functions.dates import update_date
from coldstock.functions.text import has_code, is_whole_long, location_parts, numbers, remove_spaces
from coldstock.rules import DEFAULT_RULES, Rules

# Sheet rows per bucket: the unit of parallelism inside one report. One bucket
# holds as many rows as one spreadsheet can (1,048,576), so a report that is far
# larger than any workbook still spreads over many tasks.
ROW_BUCKET = 1 << 20

# Checked cells for negatives, in report order: (column label, raw column, parser).
NEGATIVE_COLUMNS = ("Cantidad", "Presentación", "Rack", "Nivel", "Posición")


def row_bucket(sheet_row: str | Column = "sheet_row") -> Column:
    c = F.col(sheet_row) if isinstance(sheet_row, str) else sheet_row
    return F.floor(c / F.lit(ROW_BUCKET)).cast("long")


def checked_numbers(rows: DataFrame) -> DataFrame:
    """Rows with the five numbers that the negative and whole-number gates check."""
    split = rows.select("*", location_parts("ubicacion").alias("_partes"))
    cells = remove_spaces("cantidad"), "peso_kg", *[F.get("_partes", i) for i in (1, 2, 3)]
    parsed = split.select(*rows.columns, numbers(*cells).alias("_numeros"))
    return parsed.select(*rows.columns, *[F.get("_numeros", i).alias(c) for i, c in enumerate(_CHECKED)])


_CHECKED = ("_cantidad", "_peso", "_rack", "_nivel", "_posicion")


def discover(listing: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reports to load: spreadsheets directly in the landing folder.

    Lock files (``~$``), other formats and files in subfolders are excluded;
    unreadable and zero-byte files are kept, as they fail later.
    """
    prefix = rules.landing_prefix
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    is_report = (
        F.col("path").startswith(prefix)
        & (F.length(rest) > 0)
        & ~rest.contains("/")
        & F.lower(F.col("source_file")).endswith(rules.report_suffix.lower())
        & ~F.col("source_file").startswith(rules.lock_prefix)
    )
    return listing.filter(is_report).select(
        "path", "source_file", "landed_at", "byte_size", "header", "read_error"
    )


def processing_order(discovered: DataFrame) -> DataFrame:
    """Reports in processing order: lower-cased name, then exact name."""
    return discovered.orderBy(F.lower("source_file"), "source_file")


def missing_headers(rules: Rules) -> Column:
    """The required names absent from ``header``, comma-joined; empty header cells are no names."""
    required = F.array(*[F.lit(h) for h in rules.required_headers])
    present = lambda h: F.coalesce(F.array_contains(F.col("header"), h), F.lit(False))
    return F.array_join(F.filter(required, lambda h: ~present(h)), ", ")


def required_columns_check(discovered: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Required headers missing from each readable report's header row.

    Names compare exactly (case, accents, spaces); order and extras do not matter.
    """
    out = discovered.filter(F.col("header").isNotNull()).select(
        "path", "source_file", missing_headers(rules).alias("faltantes")
    )
    ok = F.col("faltantes") == ""
    return out.select(
        "path",
        "source_file",
        "faltantes",
        ok.alias("ok"),
        F.when(~ok, F.concat(F.lit(R.MSG_MISSING_COLUMNS), F.col("faltantes"))).alias("mensaje"),
    )


def bucket_stats(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (source_file, row bucket): rows, kept rows, first valid update, negatives, bad rows.

    One scan of the raw rows, partially aggregated before the shuffle.
    """
    checked = checked_numbers(rows.select("source_file", "sheet_row", update_date("fecha_actualizacion").alias("_fecha"),
                                          "codigo", "cantidad", "peso_kg", "ubicacion"))
    kept = has_code("codigo", rules)
    upd = F.col("_fecha")
    negatives = sum((F.coalesce(F.col(c) < 0, F.lit(False))).cast("long") for c in _CHECKED)
    fractional = F.lit(False)
    for c in ("_cantidad", "_rack", "_nivel", "_posicion"):
        fractional = fractional | F.coalesce(~is_whole_long(F.col(c)), F.lit(False))
    dated_row = F.when(upd.isNotNull(), F.col("sheet_row"))
    # min and min_by keep fixed-width buffers, so the aggregation stays hash-based.
    return checked.groupBy("source_file", row_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(kept).alias("filas_con_codigo"),
        F.min(dated_row).alias("fila_fecha"),
        F.min_by(upd, dated_row).alias("primera_fecha"),
        F.sum(negatives).alias("negativos"),
        F.count_if(kept & fractional).alias("filas_malas"),
    )


def merge_stats(parts: DataFrame, *by: str) -> DataFrame:
    """Merge statistics of disjoint rows into one row per key."""
    return parts.groupBy(*by).agg(
        F.sum("filas").alias("filas"),
        F.sum("filas_con_codigo").alias("filas_con_codigo"),
        F.min("fila_fecha").alias("fila_fecha"),
        F.min_by("primera_fecha", "fila_fecha").alias("primera_fecha"),
        F.sum("negativos").alias("negativos"),
        F.sum("filas_malas").alias("filas_malas"),
    )


def file_stats(buckets: DataFrame) -> DataFrame:
    """Per source_file totals of :func:`bucket_stats`."""
    return merge_stats(buckets, "source_file")


def cutoff_per_report(discovered: DataFrame, stats: DataFrame) -> DataFrame:
    """Cut-off of each readable report: the first parseable update time in sheet order."""
    readable = discovered.filter(F.col("read_error").isNull()).select("path", "source_file")
    return readable.join(stats, "source_file", "left").select(
        "path",
        "source_file",
        F.col("primera_fecha").alias("fecha_corte"),
        F.col("fila_fecha").alias("fila"),
    )


def gate_table(discovered: DataFrame, stats: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per discovered report with every gate's outcome, before ordering them."""
    missing = missing_headers(rules)
    return discovered.join(stats, "source_file", "left").select(
        "path",
        "source_file",
        "landed_at",
        "read_error",
        missing.alias("faltantes"),
        F.col("primera_fecha").alias("fecha_corte"),
        F.coalesce("filas", F.lit(0)).alias("filas"),
        F.coalesce("filas_con_codigo", F.lit(0)).alias("filas_con_codigo"),
        F.coalesce("negativos", F.lit(0)).alias("negativos"),
        F.coalesce("filas_malas", F.lit(0)).alias("filas_malas"),
    )


def file_verdicts(gates: DataFrame) -> DataFrame:
    """Verdict per discovered report; the first failing gate wins.

    Unreadable, missing columns, no cut-off: ERROR without a date. Negative
    cells: ERROR_NEGATIVOS. Fractional numbers, empty snapshot: ERROR. Else
    PROCESADO.
    """
    unreadable = F.col("read_error").isNotNull()
    no_columns = F.col("faltantes") != ""
    no_date = F.col("fecha_corte").isNull()
    negatives = F.col("negativos") > 0
    not_whole = F.col("filas_malas") > 0
    empty = F.col("filas_con_codigo") == 0
    iso = F.date_format("fecha_corte", "yyyy-MM-dd")
    estado = (
        F.when(unreadable | no_columns | no_date, F.lit(R.ERROR))
        .when(negatives, F.lit(R.ERROR_NEGATIVES))
        .when(not_whole | empty, F.lit(R.ERROR))
        .otherwise(F.lit(R.PROCESSED))
    )
    observacion = (
        F.when(unreadable, F.col("read_error"))
        .when(no_columns, F.concat(F.lit(R.MSG_MISSING_COLUMNS), F.col("faltantes")))
        .when(no_date, F.lit(R.MSG_NO_DATE))
        .when(negatives, F.lit(R.MSG_NEGATIVES))
        .when(not_whole, F.concat(F.lit(R.MSG_NOT_WHOLE + ": "),
                                  F.col("filas_malas").cast("string"), F.lit(" fila(s)")))
        .when(empty, F.lit(R.MSG_EMPTY_SNAPSHOT))
        .otherwise(F.concat(F.lit(R.MSG_OK + " | partición: fecha_corte="), iso))
    )
    early = unreadable | no_columns | no_date
    return gates.select(
        "source_file",
        "path",
        estado.alias("estado"),
        F.when(early, F.lit("")).otherwise(iso).alias("fecha_archivo"),
        observacion.alias("observacion"),
        F.when(~early, F.col("fecha_corte")).alias("fecha_corte"),
        "filas_con_codigo",
    )


def winning_reports(verdicts: DataFrame) -> DataFrame:
    """Per cut-off, the accepted report whose rows the fact keeps: the last by name.

    Names order by lower case, ties by the exact name. Rejected reports never
    win. The window runs over the verdict table (one row per report),
    partitioned by cut-off.
    """
    accepted = verdicts.filter(F.col("estado") == R.PROCESSED)
    last_first = Window.partitionBy("fecha_corte").orderBy(
        F.lower("source_file").desc(), F.col("source_file").desc()
    )
    per_date = Window.partitionBy("fecha_corte")
    ranked = accepted.select(
        "fecha_corte",
        "source_file",
        F.row_number().over(last_first).alias("_rank"),
        F.count(F.lit(1)).over(per_date).alias("n_aceptados"),
    )
    return ranked.filter(F.col("_rank") == 1).select("fecha_corte", "source_file", "n_aceptados")


def negative_findings(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Every negative checked cell of the reports in scope, rows without a code included.

    ``scope`` holds the ``source_file`` of reports that passed the header and
    date gates.
    """
    checked = checked_numbers(rows.join(scope.select("source_file"), "source_file", "left_semi"))
    negative = F.least(*_CHECKED) < 0
    long = checked.filter(negative).select(
        "source_file", "sheet_row", "codigo", "producto_raw",
        *[F.col(c).alias(label) for c, label in zip(_CHECKED, NEGATIVE_COLUMNS)],
    ).unpivot(["source_file", "sheet_row", "codigo", "producto_raw"], list(NEGATIVE_COLUMNS),
              "columna", "valor")
    return long.filter(F.col("valor") < 0).select(
        "source_file", "sheet_row", "columna", "valor", "codigo", "producto_raw"
    )


def negative_counts(findings: DataFrame) -> DataFrame:
    """Negative cells per report and column, with the report total on each row."""
    per_column = findings.groupBy("source_file", "columna").agg(F.count(F.lit(1)).alias("celdas"))
    totals = per_column.groupBy("source_file").agg(F.sum("celdas").alias("total_archivo"))
    return per_column.join(totals, "source_file").select(
        "source_file", "columna", "celdas", "total_archivo"
    )

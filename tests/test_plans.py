"""Plan checks: native execution, bounded windows and pruned fact scans."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from coldstock import jobs
from coldstock.functions.text import number, strip
from coldstock.operators import cleaning, fact
from coldstock.sinks import warehouse as W
from coldstock.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_runs_no_python(spark, tiny):
    text = plan_text(jobs.fact_snapshot_build(spark, tiny))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "PythonUDF" not in text


def test_cleaning_compiles_to_methods_that_the_jvm_optimises(spark, tiny, capsys):
    """The JVM interprets methods of more than 8,000 bytes instead of compiling them."""
    rows = tables.report_rows(spark, tiny).withColumn("fecha_corte", F.current_date())
    lines = cleaning.clean_lines(rows).withColumn("source_row_num", F.col("sheet_row"))
    fact.add_keys(lines).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_gate_statistics_are_compiled(spark, tiny):
    """Functions of array elements are interpreted, so no line's numbers are parsed in one."""
    assert "lambdafunction" not in plan_text(jobs.batch(spark, tiny).buckets)


def test_white_space_around_texts_and_numbers(spark):
    """No-break and ideographic spaces count; texts with visible ends stay as they are."""
    cells = ["a b", "\u00a0 a b\u3000", "ñ", " é\t", "", " \u2009", None]
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in rows.select(strip("c")).collect()] == ["a b", "a b", "ñ", "é", "", "", None]
    cells = ["12", "\u00a01.5e1\n", " -.5\u3000", "1 2", "1,5", "inf", "5d", "", None]
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in rows.select(number("c")).collect()] == [12.0, 15.0, -0.5, None, None, None, None, None, None]


def test_review_export_cleans_each_line_once(spark, tiny):
    """Finding the ranges reads the rows twice, so the lines are cleaned after they are placed."""
    rows = W.in_sheet_order(jobs.batch(spark, tiny).stored.stamped_rows)
    text = plan_text(cleaning.clean_lines(rows))
    cleaned, placed = text.index(" AS presentacion#"), text.index("rangepartitioning(fecha_corte")
    assert cleaned < placed


def test_comparing_warehouses_reads_each_table_once(spark, tiny):
    compared = jobs.interrupted_load_recovery(spark, tiny)
    assert plan_text(compared).count("FileScan parquet") == 2 * (1 + len(W.DIMENSION_TABLES))
    assert all(r.iguales and r.filas == r.filas_referencia for r in compared.collect())


def test_line_numbering_window_is_partitioned_by_report_and_bucket(spark, tiny):
    text = jobs.fact_snapshot_build(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in text.splitlines() if "Window [" in line]
    numbering = [w for w in windows if "row_number()" in w and "sheet_row" in w]
    offsets = [w for w in windows if "sum(filas_con_codigo" in w]
    winners = [w for w in windows if w not in numbering and w not in offsets]
    assert len(numbering) == 1 and len(offsets) == 1
    # Any other window picks the winner per cut-off over the per-report verdicts.
    assert all(re.search(r"\], \[fecha_corte#\d+\]", w) for w in winners)
    assert re.search(r"\], \[source_file#\d+, bucket#\d+L\], \[sheet_row", numbering[0])
    # The offsets window runs over one row per (report, bucket), not over lines.
    assert re.search(r"\], \[source_file#\d+\], \[bucket#\d+L ASC", offsets[0])


def test_fact_build_scans_the_raw_rows_twice(spark, tiny):
    """Once for the gate statistics, which are stored, and once to clean the winners' lines."""
    batch = jobs.batch(spark, tiny)
    scans = lambda df: len(re.findall(r"FileScan parquet \[[^\]]*sheet_row", plan_text(df)))
    assert scans(batch.buckets) == 1
    assert scans(batch.fact) == 1


def test_date_filter_prunes_fact_partitions(spark, tiny, scratch):
    wh = W.Warehouse(scratch)
    W.write_fact_partitions(jobs.fact_snapshot_build(spark, tiny), wh.fact_path)
    some = W.read_fact_history(spark, wh.fact_path).agg(F.min("fecha_corte")).first()[0]
    query = W.read_fact_history(spark, wh.fact_path).filter(F.col("fecha_corte") == F.lit(some)) \
        .groupBy("almacen").count()
    text = plan_text(query)
    assert "PartitionFilters: [isnotnull(fecha_corte" in text
    assert "ReadSchema: struct<almacen:string>" in text


WRITING = {"fact_partition_write", "fact_history_scan", "review_export", "dimension_rebuild",
           "incremental_load", "forced_reload", "ledger_append", "interrupted_load_recovery",
           "streaming_report_ingest", "streaming_stock_totals", "streaming_file_verdicts"}
# Reports whose output grain is (cut-off x grid member): both sides dimension-sized.
COVERAGE = {"slot_occupancy", "level_occupancy", "chamber_utilisation_trend"}


def test_read_only_jobs_use_hash_aggregation_and_no_python(spark, tiny):
    import inspect

    names = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == "coldstock.jobs" and not n.startswith("_")
             and n not in WRITING and n != "batch"]
    assert len(names) > 50
    for name in names:
        text = plan_text(getattr(jobs, name)(spark, tiny))
        assert "SortAggregate" not in text, name
        assert "EvalPython" not in text and "CartesianProduct" not in text, name
        if name not in COVERAGE:
            assert "BroadcastNestedLoopJoin" not in text, name

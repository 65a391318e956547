"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads ``report_rows``, ``report_files``, ``load_ledger`` and
``chamber_capacity`` (whichever it needs) as Parquet from ``root`` and returns
a DataFrame. Jobs that write (fact partitions, dimensions, review export,
loads) write into a fresh folder of the session's scratch area and return what
reading their output back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.operators import analytics as A
from coldstock.operators import cleaning, dimensions, fact, incremental, movements, quality, validation
from coldstock.plans.batch import ReportBatch
from coldstock.sources import tables
from coldstock.sources.ledger import normalize_ledger
from coldstock.sources.tables import Landing


def batch(spark: SparkSession, root: str) -> ReportBatch:
    """The full landing area of ``root`` as one batch, every report attempted."""
    return ReportBatch(Landing.from_tables(spark, root))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return batch(spark, root).fact


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """The fact without line numbers, for jobs that need none."""
    return batch(spark, root).lines


def _depot(spark: SparkSession, root: str) -> ReportBatch:
    """The depot's reports, which follow the same pallets from count to count."""
    return ReportBatch(Landing.from_tables(spark, root, "depot"))


def _slots(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_slot(tables.chamber_capacity(spark, root))


# Row-level parsing and classification of every raw line.

def quantity_parse(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_quantities(tables.report_rows(spark, root))


def date_parse(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_dates(tables.report_rows(spark, root))


def location_split(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.split_location(tables.report_rows(spark, root))


def warehouse_classification(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.classify_warehouse(tables.report_rows(spark, root))


def product_classification(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.classify_product(tables.report_rows(spark, root))


# Discovery and whole-file gates.

def report_discovery(spark: SparkSession, root: str) -> DataFrame:
    found = validation.discover(tables.report_files(spark, root))
    return validation.processing_order(found).select("path", "source_file", "landed_at", "byte_size")


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    return validation.required_columns_check(batch(spark, root).discovered)


def cutoff_date_per_report(spark: SparkSession, root: str) -> DataFrame:
    b = batch(spark, root)
    return validation.cutoff_per_report(b.discovered, b.stats)


def negative_cell_findings(spark: SparkSession, root: str) -> DataFrame:
    return batch(spark, root).negative_findings


def negative_counts(spark: SparkSession, root: str) -> DataFrame:
    return validation.negative_counts(batch(spark, root).negative_findings)


def whole_number_check(spark: SparkSession, root: str) -> DataFrame:
    gates = batch(spark, root).gates
    scope = gates.filter(
        F.col("read_error").isNull() & (F.col("faltantes") == "") & F.col("fecha_corte").isNotNull()
        & (F.col("negativos") == 0)
    )
    return scope.select("source_file", "filas_malas", (F.col("filas_malas") == 0).alias("ok"))


def snapshot_guard(spark: SparkSession, root: str) -> DataFrame:
    gates = batch(spark, root).gates
    scope = gates.filter(
        F.col("read_error").isNull() & (F.col("faltantes") == "") & F.col("fecha_corte").isNotNull()
        & (F.col("negativos") == 0) & (F.col("filas_malas") == 0)
    )
    return scope.select(
        "source_file", "filas_con_codigo", (F.col("filas_con_codigo") > 0).alias("ok")
    )


def file_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return batch(spark, root).verdicts.select(
        "source_file", "path", "estado", "fecha_archivo", "observacion"
    )


def winning_report_per_date(spark: SparkSession, root: str) -> DataFrame:
    return batch(spark, root).winners.select("fecha_corte", "source_file", "n_aceptados")


def output_file_names(spark: SparkSession, root: str) -> DataFrame:
    return batch(spark, root).winners.select(
        "fecha_corte", incremental.review_file_name().alias("archivo_excel")
    )


def superseded_reports(spark: SparkSession, root: str) -> DataFrame:
    return batch(spark, root).superseded


# Clean lines and the snapshot fact.

def clean_reports(spark: SparkSession, root: str) -> DataFrame:
    return batch(spark, root).clean


def location_key_build(spark: SparkSession, root: str) -> DataFrame:
    return fact.location_keys(batch(spark, root).clean)


def snapshot_row_ids(spark: SparkSession, root: str) -> DataFrame:
    numbered = batch(spark, root).numbered
    return numbered.select(
        "source_file",
        "sheet_row",
        F.col("source_row_num").cast("long").alias("source_row_num"),
        fact.snapshot_row_id("fecha_corte", "source_file", "source_row_num").alias(
            "snapshot_row_id"
        ),
    )


def fact_snapshot_build(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root)


# Dimensions.

def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_customer(_lines(spark, root))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_product(_lines(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_date(_lines(spark, root))


def dim_slot(spark: SparkSession, root: str) -> DataFrame:
    return _slots(spark, root)


# Stock analytics.

def stock_by_product(spark: SparkSession, root: str) -> DataFrame:
    return A.stock_by(_lines(spark, root), "producto_key")


def stock_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return A.stock_by(_lines(spark, root), "almacen")


def stock_by_chamber(spark: SparkSession, root: str) -> DataFrame:
    return A.stock_by(_lines(spark, root), "camara")


def stock_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return A.stock_by(_lines(spark, root), "cliente_key")


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    return A.stock_history(_lines(spark, root))


def stock_rollup(spark: SparkSession, root: str) -> DataFrame:
    return A.stock_rollup(_lines(spark, root))


def production_mix(spark: SparkSession, root: str) -> DataFrame:
    return A.production_mix(_lines(spark, root))


def status_mix(spark: SparkSession, root: str) -> DataFrame:
    return A.status_mix(_lines(spark, root))


def slot_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return A.slot_occupancy(_lines(spark, root), _slots(spark, root))


def level_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return A.level_occupancy(_lines(spark, root), _slots(spark, root))


def off_grid_locations(spark: SparkSession, root: str) -> DataFrame:
    return A.off_grid_locations(_lines(spark, root), _slots(spark, root))


def slot_customer_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return A.slot_customer_conflicts(_lines(spark, root), _slots(spark, root))


def slot_turnover(spark: SparkSession, root: str) -> DataFrame:
    return A.slot_turnover(_lines(spark, root), _slots(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return A.star_join(_fact(spark, root), _slots(spark, root))


def chamber_utilisation_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.chamber_utilisation_trend(_lines(spark, root), _slots(spark, root))


def customer_expiry_exposure(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_expiry_exposure(_lines(spark, root), horizon_days=30)


def external_stock_share(spark: SparkSession, root: str) -> DataFrame:
    return A.external_stock_share(_lines(spark, root))


def top_customers_per_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return A.top_customers(_lines(spark, root), k=10)


def expiry_risk(spark: SparkSession, root: str) -> DataFrame:
    return A.expiry_risk(_lines(spark, root))


def stock_age_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.stock_age_profile(_lines(spark, root))


def lot_trace(spark: SparkSession, root: str) -> DataFrame:
    return A.lot_trace(_lines(spark, root))


def stock_change_between_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    return A.stock_change_between_cutoffs(_lines(spark, root))


def monthly_average_stock(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_average_stock(_lines(spark, root))


def cutoff_gaps(spark: SparkSession, root: str) -> DataFrame:
    return A.cutoff_gaps(_lines(spark, root), cadence_days=7)


def customer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_name_variants(_lines(spark, root))


def product_description_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return A.product_description_conflicts(_lines(spark, root))


def approx_distinct_lots(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_lots(_lines(spark, root))


def approx_expiry_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_expiry_quantiles(_lines(spark, root))


# Between stock counts.

def slot_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    return movements.slot_dwell_time(_depot(spark, root).lines, _slots(spark, root))


def stock_movements(spark: SparkSession, root: str) -> DataFrame:
    return movements.stock_movements(_depot(spark, root).lines)


def fefo_breaches(spark: SparkSession, root: str) -> DataFrame:
    return movements.fefo_breaches(_depot(spark, root).lines)


def recall_register(spark: SparkSession, root: str) -> DataFrame:
    """Write the register of lots at the depot and return the written table."""
    from coldstock.sinks import warehouse as W

    path = f"{_warehouse(spark, 'recall_register').root}/recall_register"
    W.write_recall_register(movements.recall_register(_depot(spark, root).lines), path)
    return spark.read.parquet(path)


def report_correction_diff(spark: SparkSession, root: str) -> DataFrame:
    return _depot(spark, root).corrections


def customer_storage_days(spark: SparkSession, root: str) -> DataFrame:
    return movements.customer_storage_days(_lines(spark, root))


# Data quality over raw rows and arrivals.

def rows_without_code(spark: SparkSession, root: str) -> DataFrame:
    return quality.rows_without_code(tables.report_rows(spark, root))


def report_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.report_quality_profile(tables.report_rows(spark, root))


def duplicate_stock_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_stock_lines(tables.report_rows(spark, root))


def stale_update_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.stale_update_lines(batch(spark, root).stamped_rows)


def report_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    b = batch(spark, root)
    return quality.report_arrival_lag(
        b.discovered, validation.cutoff_per_report(b.discovered, b.stats), late_days=7
    )


# Ledger.

def ledger_normalize(spark: SparkSession, root: str) -> DataFrame:
    return normalize_ledger(tables.load_ledger(spark, root))


def pending_reports(spark: SparkSession, root: str) -> DataFrame:
    discovered = validation.discover(tables.report_files(spark, root))
    return incremental.pending_reports(discovered, tables.load_ledger(spark, root))


def changed_after_load(spark: SparkSession, root: str) -> DataFrame:
    """Only reports that the ledger shows as loaded are read and judged."""
    landing = Landing.from_tables(spark, root)
    loads = incremental.last_loads(tables.load_ledger(spark, root))
    discovered = validation.discover(landing.listing)
    loaded = discovered.join(loads, "source_file", "left_semi")
    return incremental.changed_after_load(discovered, loads, ReportBatch(landing, attempted=loaded).verdicts)


def ledger_orphans(spark: SparkSession, root: str) -> DataFrame:
    discovered = validation.discover(tables.report_files(spark, root))
    return incremental.ledger_orphans(tables.load_ledger(spark, root), discovered)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing.from_tables(spark, root)
    discovered = validation.discover(landing.listing)
    pending = incremental.pending_reports(discovered, tables.load_ledger(spark, root))
    run = ReportBatch(landing, attempted=pending)
    return incremental.run_summary(discovered, pending, run.verdicts)



# Jobs that write: each uses a fresh folder of the session's scratch area.

RUN_TIME = "2026-01-01 00:00:00"


def _warehouse(spark: SparkSession, name: str):
    from coldstock.session import new_run_folder
    from coldstock.sinks.warehouse import Warehouse

    return Warehouse(new_run_folder(spark, name))


def fact_partition_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact by cut-off into an empty folder and summarise what reads back."""
    from coldstock.sinks import warehouse as W

    wh = _warehouse(spark, "fact_partition_write")
    W.write_fact_partitions(_fact(spark, root), wh.fact_path)
    back = W.read_fact_history(spark, wh.fact_path)
    return back.groupBy("fecha_corte").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("source_file").alias("archivos"),
        F.min("source_file").alias("source_file"),
    )


def fact_history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact by cut-off, then read the whole history back from its partitions."""
    from coldstock.sinks import warehouse as W

    wh = _warehouse(spark, "fact_history_scan")
    W.write_fact_partitions(_fact(spark, root), wh.fact_path)
    return W.read_fact_history(spark, wh.fact_path)


def review_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one review folder per cut-off and return what reading them back gives."""
    from coldstock.sinks import warehouse as W

    wh = _warehouse(spark, "review_export")
    rows = W.in_sheet_order(batch(spark, root).stored.stamped_rows)
    W.write_review_export(cleaning.clean_lines(rows), wh.review_path)
    return W.read_review_export(spark, wh.review_path)


def dimension_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact, rebuild the four dimensions from it, return their row counts."""
    from coldstock.sinks import warehouse as W

    wh = _warehouse(spark, "dimension_rebuild")
    W.write_fact_partitions(_fact(spark, root), wh.fact_path)
    history = W.read_fact_history(spark, wh.fact_path)
    W.rebuild_dimensions(history, tables.chamber_capacity(spark, root), wh)
    return W.dimension_row_counts(spark, wh)


def _load_run(spark: SparkSession, root: str, name: str, force: bool = False):
    from coldstock.plans.load import LoadRun, seed_ledger

    wh = _warehouse(spark, name)
    seed_ledger(tables.load_ledger(spark, root), wh)
    return LoadRun(spark, Landing.from_tables(spark, root), wh,
                   tables.chamber_capacity(spark, root), RUN_TIME, force=force)


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every pending report into a warehouse seeded with the given ledger."""
    return _load_run(spark, root, "incremental_load").run()


def forced_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload every discovered report regardless of the ledger."""
    return _load_run(spark, root, "forced_reload", force=True).run()


def ledger_append(spark: SparkSession, root: str) -> DataFrame:
    """The whole ledger after an incremental run: earlier rows plus this run's."""
    from coldstock.sources.ledger import read_ledger

    run = _load_run(spark, root, "ledger_append")
    run.run()
    return read_ledger(spark, run.warehouse.ledger_path)


def interrupted_load_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Stop a load after its data writes, rerun it, and compare with one clean run.

    Returns one row per table: rows after recovery, rows after an uninterrupted
    run, and whether both hold the same rows.
    """
    from coldstock.plans.load import LoadRun, compare_warehouses

    stopped = _load_run(spark, root, "recovery_stopped")
    if stopped.has_work():
        stopped.write_data()
    recovered = LoadRun(spark, stopped.landing, stopped.warehouse, stopped.capacity, RUN_TIME)
    recovered.run()
    clean = _load_run(spark, root, "recovery_reference")
    clean.run()
    return compare_warehouses(spark, recovered.warehouse, clean.warehouse)


# Streaming: the input tables are read as file streams by one streaming loader.

def _streamed(spark: SparkSession, root: str, name: str):
    from coldstock.session import new_run_folder
    from coldstock.streaming.ingest import StreamingLoader, file_streams

    loader = StreamingLoader(spark, new_run_folder(spark, name), RUN_TIME)
    query = loader.start(*file_streams(spark, root), available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return loader


def streaming_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot fact kept current by the streaming loader, after all input arrived."""
    fact_rows = _streamed(spark, root, "streaming_report_ingest").fact()
    return fact_rows.select(
        "snapshot_row_id", "fecha_corte", "source_file", "source_row_num", "producto_key",
        "cliente_key", "ubicacion_key", "cantidad_cajas", "toneladas",
    )


def streaming_stock_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per cut-off and warehouse totals kept current by the streaming loader."""
    return _streamed(spark, root, "streaming_stock_totals").totals()


def streaming_file_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per discovered report, emitted once by the streaming loader."""
    loader = _streamed(spark, root, "streaming_file_verdicts")
    return loader.verdicts().select("path", "source_file", "estado", "fecha_archivo", "observacion")

"""Properties of the fact and analytics that hold for any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from coldstock import jobs
from coldstock.operators import analytics, dimensions
from coldstock.plans.batch import ReportBatch
from coldstock.sinks import warehouse as W
from coldstock.sources.tables import Landing, chamber_capacity
from reference import normalized


def test_results_do_not_depend_on_partitioning(spark, tiny):
    base = jobs.batch(spark, tiny)
    shuffled = ReportBatch(Landing(base.landing.listing.repartition(3),
                                   base.landing.rows.repartition(7, "empresa")))
    cols = ["snapshot_row_id", "source_row_num", "cantidad_cajas", "toneladas", "ubicacion_key"]
    assert normalized(base.fact.select(*cols).collect()) == normalized(
        shuffled.fact.select(*cols).collect())


def test_row_ids_are_unique_and_numbers_dense(spark, small):
    fact = jobs.fact_snapshot_build(spark, small)
    stats = fact.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("snapshot_row_id").alias("ids")).first()
    assert stats.n == stats.ids
    per_file = fact.groupBy("source_file").agg(F.min("source_row_num").alias("lo"),
                                               F.max("source_row_num").alias("hi"),
                                               F.count(F.lit(1)).alias("n")).collect()
    assert all(r.lo == 2 and r.hi == r.n + 1 for r in per_file)


def test_each_cutoff_holds_one_report(spark, small):
    fact = jobs.fact_snapshot_build(spark, small)
    counts = fact.groupBy("fecha_corte").agg(F.count_distinct("source_file").alias("n")).collect()
    assert counts and all(r.n == 1 for r in counts)


def test_star_join_keeps_the_row_count(spark, tiny):
    assert jobs.star_join(spark, tiny).count() == jobs.fact_snapshot_build(spark, tiny).count()


def test_occupied_plus_free_is_capacity_and_levels_add_up(spark, tiny):
    occ = jobs.slot_occupancy(spark, tiny).collect()
    assert occ and all(r.ocupados + r.libres == r.slots for r in occ)
    levels = jobs.level_occupancy(spark, tiny).groupBy("fecha_corte", "camara").agg(
        F.sum("ocupados").alias("o"), F.sum("slots").alias("s")).collect()
    by = {(r.fecha_corte, r.camara): (r.o, r.s) for r in levels}
    assert all(by[(r.fecha_corte, r.camara)] == (r.ocupados, r.slots) for r in occ)


def test_slot_grid_size_is_the_product_of_capacities(spark, tiny):
    cap = chamber_capacity(spark, tiny)
    expected = cap.select(F.sum(F.col("racks") * F.col("niveles") * F.col("posiciones"))).first()[0]
    slots = dimensions.dim_slot(cap)
    assert slots.count() == expected == slots.select("ubicacion_key").distinct().count()


def test_rollup_levels_add_up(spark, tiny):
    roll = jobs.stock_rollup(spark, tiny)
    totals = {r.fecha_corte: r.pallets for r in roll.filter("nivel = 0").collect()}
    finest = roll.filter("nivel = 3").groupBy("fecha_corte").agg(F.sum("pallets").alias("p")).collect()
    assert totals == {r.fecha_corte: r.p for r in finest}


def test_shares_add_to_one(spark, tiny):
    for share in (jobs.production_mix(spark, tiny), jobs.status_mix(spark, tiny)):
        sums = share.groupBy("fecha_corte").agg(F.sum("participacion").alias("s")).collect()
        assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_fact_history_scan_round_trips_and_is_empty_when_missing(spark, tiny, scratch):
    fact = jobs.fact_snapshot_build(spark, tiny)
    wh = W.Warehouse(scratch)
    assert W.read_fact_history(spark, wh.fact_path).count() == 0
    empty = W.read_fact_history(spark, wh.fact_path)
    assert [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in fact.schema]
    W.write_fact_partitions(fact, wh.fact_path)
    back = W.read_fact_history(spark, wh.fact_path)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_overwrite_replaces_only_written_cutoffs(spark, tiny, scratch):
    fact = jobs.fact_snapshot_build(spark, tiny)
    wh = W.Warehouse(scratch)
    W.write_fact_partitions(fact, wh.fact_path)
    first = fact.agg(F.min("fecha_corte")).first()[0]
    W.write_fact_partitions(fact.filter(F.col("fecha_corte") == first).limit(1), wh.fact_path)
    back = W.read_fact_history(spark, wh.fact_path)
    assert back.filter(F.col("fecha_corte") == first).count() == 1
    assert back.filter(F.col("fecha_corte") != first).count() == fact.filter(
        F.col("fecha_corte") != first).count()


def test_approximations_are_within_bounds(spark, small):
    fact = jobs.fact_snapshot_build(spark, small)
    exact = {r.fecha_corte: r.n for r in fact.filter(F.col("lote").isNotNull()).groupBy(
        "fecha_corte").agg(F.count_distinct("producto_key", "lote").alias("n")).collect()}
    approx = {r.fecha_corte: r.lotes_aprox for r in analytics.approx_distinct_lots(fact).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    days = fact.filter(F.col("fecha_caducidad").isNotNull()).select(
        "fecha_corte", F.datediff("fecha_caducidad", "fecha_corte").alias("d"))
    values = {}
    for r in days.collect():
        values.setdefault(r.fecha_corte, []).append(r.d)
    for r in analytics.approx_expiry_quantiles(fact).collect():
        vs = values[r.fecha_corte]
        n = len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n

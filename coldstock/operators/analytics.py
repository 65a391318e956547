"""Stock analytics over the snapshot fact.

Each snapshot is a complete stock count, so measures are semi-additive: they
add within a cut-off and never across cut-offs. Every aggregate groups by
``fecha_corte`` first. Tonnes are summed exactly at two decimals and returned
as doubles. Aggregations combine map-side before their shuffle, and windows run
only over already-aggregated rows (one per cut-off and group), never over raw
fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstock.functions.text import tonnes_sum
from coldstock.operators.dimensions import date_attributes
from coldstock.rules import DEFAULT_RULES, Rules

_TONNES_DEC = "decimal(28,2)"


def shared(df: DataFrame) -> DataFrame:
    """Materialise a small aggregate that several branches of one report read.

    Catalyst rewrites each branch differently (inferred filters, pruned
    columns), so branches would otherwise rebuild the whole fact. The
    aggregate is written once to the cluster's checkpoint folder and read back
    by every branch; it is bounded by cut-offs times grid members, not by rows.
    """
    from coldstock.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def measures() -> list[Column]:
    """Pallets (rows), boxes and exact tonnes; sums are null when every value is."""
    return [
        F.count(F.lit(1)).alias("pallets"),
        F.sum("cantidad_cajas").alias("cajas"),
        tonnes_sum("toneladas").alias("toneladas"),
    ]


def stock_by(fact: DataFrame, *columns: str) -> DataFrame:
    """Pallets, boxes and tonnes per cut-off and the given columns; nulls form groups."""
    return fact.groupBy("fecha_corte", *columns).agg(*measures())


def with_share(totals: DataFrame, by: str = "fecha_corte") -> DataFrame:
    """Add ``participacion``: each row's tonnes over its cut-off's total tonnes.

    Null when either is null or the total is zero. The window runs over one
    aggregated row per group, not over fact rows.
    """
    total = F.sum("toneladas").over(Window.partitionBy(by))
    share = F.when(total != 0, F.col("toneladas") / total)
    return totals.withColumn("participacion", share)


def production_mix(fact: DataFrame) -> DataFrame:
    return with_share(stock_by(fact, "tipo_produccion"))


def status_mix(fact: DataFrame) -> DataFrame:
    return with_share(stock_by(fact, "estado_producto"))


def stock_history(fact: DataFrame) -> DataFrame:
    """Measures per cut-off and product family, with date key and month."""
    totals = stock_by(fact, "producto")
    return totals.select(
        "fecha_corte",
        F.date_format("fecha_corte", "yyyyMMdd").alias("fecha_key"),
        F.date_format("fecha_corte", "yyyy-MM").alias("anio_mes"),
        "producto",
        "pallets",
        "cajas",
        "toneladas",
    )


def stock_rollup(fact: DataFrame) -> DataFrame:
    """Stock per cut-off rolled up: group, warehouse, family, with subtotals.

    ``nivel`` tells subtotals (3 = finest) from null values in the data.
    """
    levels = ("almacen_grupo", "almacen", "producto")
    rolled = fact.rollup("fecha_corte", *levels).agg(
        *measures(), *[F.grouping(c).alias(f"_g_{c}") for c in ("fecha_corte", *levels)]
    )
    nivel = (3 - sum(F.col(f"_g_{c}") for c in levels)).cast("int")
    return rolled.filter(F.col("_g_fecha_corte") == 0).select(
        "fecha_corte", nivel.alias("nivel"), *levels, "pallets", "cajas", "toneladas"
    )


def cutoffs(fact: DataFrame) -> DataFrame:
    """Distinct cut-off dates with the previous one (``fecha_anterior``).

    ``fact`` may be any frame with ``fecha_corte`` holding every cut-off (the
    fact, or an aggregate of it). The window orders one row per cut-off date,
    so it is bounded by the number of snapshots, not by fact rows.
    """
    dates = fact.select("fecha_corte").distinct()
    return dates.withColumn(
        "fecha_anterior", F.lag("fecha_corte").over(Window.orderBy("fecha_corte"))
    )


def cutoff_gaps(fact: DataFrame, cadence_days: int = 7) -> DataFrame:
    pairs = cutoffs(fact).filter(F.col("fecha_anterior").isNotNull())
    dias = F.datediff("fecha_corte", "fecha_anterior")
    return pairs.filter(dias > cadence_days).select(
        "fecha_anterior", "fecha_corte", dias.cast("int").alias("dias")
    )


def _held(fact: DataFrame) -> DataFrame:
    """Distinct (cut-off, slot key, warehouse) of the fact, every cut-off included.

    Pairs are de-duplicated map-side before they shuffle, so a slot with many
    pallets costs one row, and every later branch reads this one exchange
    instead of rebuilding the fact.
    """
    return shared(fact.select("fecha_corte", "ubicacion_key", "almacen").distinct())


def _home_on_grid(held: DataFrame, slots: DataFrame) -> DataFrame:
    """Held (cut-off, slot) pairs of the slot's own warehouse on the grid.

    The grid is generated from the fixed capacity table, so its size is
    bounded by the building and it is broadcast.
    """
    grid = F.broadcast(slots.select("ubicacion_key", "almacen", "camara", "nivel"))
    return held.filter(F.col("ubicacion_key").isNotNull()).join(grid, ["ubicacion_key", "almacen"])


def _cutoff_frame(dates_source: DataFrame, members: DataFrame) -> DataFrame:
    """Every (cut-off, member) pair: the output grain of coverage reports.

    Both sides are dimension-sized: distinct cut-off dates and grid members
    (chambers or chamber levels of the fixed capacity table).
    """
    dates = dates_source.select("fecha_corte").distinct()
    return dates.crossJoin(F.broadcast(members))


def slot_occupancy(fact: DataFrame, slots: DataFrame) -> DataFrame:
    """Per cut-off and chamber: grid slots, occupied, free and occupied share.

    A slot is occupied when at least one fact row of the slot's own warehouse
    carries its key; external stock under a home key does not occupy it.
    Chambers without stock appear with zero occupied slots.
    """
    held = _held(fact)
    capacity = slots.groupBy("camara").agg(F.count(F.lit(1)).alias("slots"))
    occupied = _home_on_grid(held, slots).groupBy("fecha_corte", "camara").agg(
        F.count(F.lit(1)).alias("ocupados")
    )
    frame = _cutoff_frame(held, capacity)
    out = frame.join(occupied, ["fecha_corte", "camara"], "left").withColumn(
        "ocupados", F.coalesce("ocupados", F.lit(0)).cast("long")
    )
    return out.select(
        "fecha_corte",
        "camara",
        "slots",
        "ocupados",
        (F.col("slots") - F.col("ocupados")).alias("libres"),
        (F.col("ocupados") / F.col("slots")).alias("ratio"),
    )


def level_occupancy(fact: DataFrame, slots: DataFrame) -> DataFrame:
    """Per cut-off, chamber and level: grid slots and occupied slots."""
    held = _held(fact)
    capacity = slots.groupBy("camara", "nivel").agg(F.count(F.lit(1)).alias("slots"))
    occupied = _home_on_grid(held, slots).groupBy("fecha_corte", "camara", "nivel").agg(
        F.count(F.lit(1)).alias("ocupados")
    )
    frame = _cutoff_frame(held, capacity)
    return frame.join(occupied, ["fecha_corte", "camara", "nivel"], "left").select(
        "fecha_corte",
        "camara",
        "nivel",
        "slots",
        F.coalesce("ocupados", F.lit(0)).cast("long").alias("ocupados"),
    )


def chamber_utilisation_trend(fact: DataFrame, slots: DataFrame) -> DataFrame:
    """Occupied share of each chamber at each cut-off, against the previous cut-off.

    The window runs over one occupancy row per (chamber, cut-off), partitioned
    by chamber: bounded by the grid and the number of snapshots.
    """
    occ = slot_occupancy(fact, slots)
    previous = Window.partitionBy("camara").orderBy("fecha_corte")
    return occ.select(
        "camara",
        "fecha_corte",
        "slots",
        "ocupados",
        "ratio",
        F.lag("ratio").over(previous).alias("ratio_anterior"),
    ).withColumn("cambio", F.col("ratio") - F.col("ratio_anterior"))


def customer_expiry_exposure(fact: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Per cut-off and customer: tonnes held, expired, and expiring within the horizon.

    ``por_vencer`` counts lines with 0 <= days to expiry <= horizon; ``vencidas``
    lines already past expiry; tonnes are summed exactly, nulls ignored.
    """
    d = F.datediff("fecha_caducidad", "fecha_corte")
    t = F.col("toneladas").try_cast(_TONNES_DEC)
    soon = (d >= 0) & (d <= horizon_days)
    sums = fact.filter(F.col("cliente_key").isNotNull()).groupBy("fecha_corte", "cliente_key").agg(
        F.sum(t).alias("_t"),
        F.sum(F.when(soon, t)).alias("_s"),
        F.sum(F.when(d < 0, t)).alias("_v"),
        F.count_if(soon).alias("pallets_por_vencer"),
    )
    zero = F.lit(0).cast(_TONNES_DEC)
    total = F.col("_t").cast("double")
    expiring = F.coalesce(F.col("_s"), zero).cast("double")
    return sums.select(
        "fecha_corte",
        "cliente_key",
        total.alias("toneladas"),
        expiring.alias("toneladas_por_vencer"),
        F.coalesce(F.col("_v"), zero).cast("double").alias("toneladas_vencidas"),
        "pallets_por_vencer",
        F.when(total != 0, expiring / total).alias("participacion_por_vencer"),
    )


def off_grid_locations(fact: DataFrame, slots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fact keys off the grid (FUERA_DE_RED) or on it under another warehouse (OTRO_ALMACEN)."""
    grid = F.broadcast(slots.select("ubicacion_key", F.lit(True).alias("_en_red")))
    keyed = fact.filter(F.col("ubicacion_key").isNotNull()).join(grid, "ubicacion_key", "left")
    motivo = (
        F.when(F.col("_en_red").isNull(), F.lit("FUERA_DE_RED"))
        .when(~F.col("almacen").eqNullSafe(F.lit(rules.home_warehouse)), F.lit("OTRO_ALMACEN"))
    )
    return (
        keyed.withColumn("motivo", motivo)
        .filter(F.col("motivo").isNotNull())
        .groupBy("fecha_corte", "ubicacion_key", "almacen", "motivo")
        .agg(F.count(F.lit(1)).alias("pallets"))
    )


def slot_customer_conflicts(fact: DataFrame, slots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Grid slots holding stock of two or more customers at one cut-off."""
    grid = F.broadcast(slots.select("ubicacion_key"))
    home = fact.filter(F.col("almacen") == rules.home_warehouse).join(grid, "ubicacion_key", "left_semi")
    per_customer = home.groupBy("fecha_corte", "ubicacion_key", "cliente_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_slot = per_customer.groupBy("fecha_corte", "ubicacion_key").agg(
        F.count("cliente_key").alias("clientes"), F.sum("_n").alias("pallets")
    )
    return per_slot.filter(F.col("clientes") >= 2).select(
        "fecha_corte", "ubicacion_key", "clientes", F.col("pallets").cast("long")
    )


def slot_turnover(fact: DataFrame, slots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Slots that kept, changed, emptied or newly received product between cut-offs.

    Product sets are compared exactly without collecting them: each slot's
    products now and at the previous cut-off are tagged and grouped by
    (cut-off, slot, product); with A the set now and B the set before, A = B
    exactly when |A| = |B| = |A ∩ B|. Every branch reads one de-duplicated
    exchange of (cut-off, slot, warehouse, product).
    """
    base = shared(fact.select("fecha_corte", "ubicacion_key", "almacen", "producto_key").distinct())
    grid = F.broadcast(slots.select("ubicacion_key", "almacen"))
    contents = base.join(grid, ["ubicacion_key", "almacen"], "left_semi").select(
        "fecha_corte", "ubicacion_key", "producto_key"
    )
    pairs = F.broadcast(cutoffs(base).filter(F.col("fecha_anterior").isNotNull()))
    now = contents.join(pairs.select("fecha_corte"), "fecha_corte").select(
        "fecha_corte", "ubicacion_key", "producto_key", F.lit(1).alias("_ahora"),
        F.lit(0).alias("_antes"),
    )
    before = contents.join(
        pairs.select(F.col("fecha_corte").alias("_sig"), F.col("fecha_anterior").alias("fecha_corte")),
        "fecha_corte",
    ).select(F.col("_sig").alias("fecha_corte"), "ubicacion_key", "producto_key",
             F.lit(0).alias("_ahora"), F.lit(1).alias("_antes"))
    per_product = now.unionByName(before).groupBy("fecha_corte", "ubicacion_key", "producto_key").agg(
        F.max("_ahora").alias("a"), F.max("_antes").alias("b")
    )
    per_slot = per_product.groupBy("fecha_corte", "ubicacion_key").agg(
        F.sum("a").alias("n_ahora"), F.sum("b").alias("n_antes"),
        F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("n_comun"),
    )
    a, b, c = F.col("n_ahora"), F.col("n_antes"), F.col("n_comun")
    same = (a > 0) & (b > 0) & (a == b) & (b == c)
    counts = per_slot.groupBy("fecha_corte").agg(
        F.count_if(same).alias("iguales"),
        F.count_if((a > 0) & (b > 0) & ~same).alias("cambiados"),
        F.count_if((a == 0) & (b > 0)).alias("vaciados"),
        F.count_if((a > 0) & (b == 0)).alias("nuevos"),
    )
    return pairs.join(counts, "fecha_corte", "left").select(
        "fecha_corte",
        "fecha_anterior",
        *[F.coalesce(c_, F.lit(0)).cast("long").alias(c_) for c_ in
          ("iguales", "cambiados", "vaciados", "nuevos")],
    )


def external_stock_share(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per cut-off and customer: tonnes, tonnes in external warehouses and their share."""
    t = F.col("toneladas").try_cast(_TONNES_DEC)
    external = F.col("almacen_grupo") == rules.external_group
    sums = fact.filter(F.col("cliente_key").isNotNull()).groupBy("fecha_corte", "cliente_key").agg(
        F.sum(t).alias("_t"), F.sum(F.when(external, t)).alias("_e")
    )
    tot = F.col("_t").cast("double")
    ext = F.coalesce(F.col("_e"), F.lit(0).cast(_TONNES_DEC)).cast("double")
    return sums.select(
        "fecha_corte",
        "cliente_key",
        tot.alias("toneladas"),
        ext.alias("toneladas_externas"),
        F.when(tot != 0, ext / tot).alias("participacion_externa"),
    )


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k customers holding most tonnes per cut-off; ties by pallets, then key."""
    per = fact.filter(F.col("cliente_key").isNotNull()).groupBy("fecha_corte", "cliente_key").agg(
        F.coalesce(tonnes_sum("toneladas"), F.lit(0.0)).alias("toneladas"),
        F.count(F.lit(1)).alias("pallets"),
    )
    rank = Window.partitionBy("fecha_corte").orderBy(
        F.desc("toneladas"), F.desc("pallets"), F.asc("cliente_key")
    )
    return per.withColumn("puesto", F.row_number().over(rank)).filter(F.col("puesto") <= k).select(
        "fecha_corte", F.col("puesto").cast("int"), "cliente_key", "toneladas", "pallets"
    )


def _banded(fact: DataFrame, days: Column, bands: list[tuple[Column, str]], missing: str) -> DataFrame:
    tramo = F.when(days.isNull(), F.lit(missing))
    for cond, label in bands:
        tramo = tramo.when(cond, F.lit(label))
    return fact.withColumn("tramo", tramo).groupBy("fecha_corte", "tramo").agg(
        F.count(F.lit(1)).alias("pallets"), tonnes_sum("toneladas").alias("toneladas")
    )


def expiry_risk(fact: DataFrame) -> DataFrame:
    """Stock per cut-off by days to expiry, expired stock included."""
    d = F.datediff("fecha_caducidad", "fecha_corte")
    bands = [(d < 0, "VENCIDO"), (d <= 30, "0-30"), (d <= 90, "31-90"), (d <= 180, "91-180"),
             (d > 180, "MAS_180")]
    return _banded(fact, d, bands, "SIN_FECHA")


def stock_age_profile(fact: DataFrame) -> DataFrame:
    """Stock per cut-off by days since manufacture."""
    a = F.datediff("fecha_corte", "fecha_fabricacion")
    bands = [(a < 0, "FUTURA"), (a <= 30, "0-30"), (a <= 90, "31-90"), (a <= 180, "91-180"),
             (a <= 365, "181-365"), (a > 365, "MAS_365")]
    return _banded(fact, a, bands, "SIN_FECHA")


def lot_trace(fact: DataFrame) -> DataFrame:
    """Per product lot: first and last cut-off in stock, cut-offs seen, pallets."""
    per_date = fact.filter(F.col("lote").isNotNull()).groupBy(
        "producto_key", "lote", "fecha_corte"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_date.groupBy("producto_key", "lote").agg(
        F.min("fecha_corte").alias("primera"),
        F.max("fecha_corte").alias("ultima"),
        F.count(F.lit(1)).alias("cortes"),
        F.max("_n").alias("max_pallets"),
        F.max_by("_n", "fecha_corte").alias("pallets_ultima"),
    )


def stock_change_between_cutoffs(fact: DataFrame) -> DataFrame:
    """Per product: pallets and tonnes at each cut-off against the previous one."""
    t = F.col("toneladas").try_cast(_TONNES_DEC)
    per = shared(fact.groupBy("fecha_corte", "producto_key").agg(
        F.count(F.lit(1)).alias("p"), F.coalesce(F.sum(t), F.lit(0).cast(_TONNES_DEC)).alias("t")
    ))
    pairs = F.broadcast(cutoffs(per).filter(F.col("fecha_anterior").isNotNull()))
    now = per.join(pairs, "fecha_corte").select(
        "fecha_corte", "fecha_anterior", "producto_key", F.col("p").alias("pallets"),
        F.col("t").alias("toneladas"),
    )
    before = per.join(
        pairs.select(F.col("fecha_corte").alias("_sig"), F.col("fecha_anterior").alias("fecha_corte")),
        "fecha_corte",
    ).select(
        F.col("_sig").alias("fecha_corte"), F.col("fecha_corte").alias("fecha_anterior"),
        "producto_key", F.col("p").alias("pallets_anterior"), F.col("t").alias("toneladas_anterior"),
    )
    both = now.join(before, ["fecha_corte", "fecha_anterior", "producto_key"], "full")
    zero = F.lit(0).cast(_TONNES_DEC)
    p1, p0 = F.coalesce("pallets", F.lit(0)), F.coalesce("pallets_anterior", F.lit(0))
    t1, t0 = F.coalesce("toneladas", zero), F.coalesce("toneladas_anterior", zero)
    return both.select(
        "fecha_corte",
        "fecha_anterior",
        "producto_key",
        p0.cast("long").alias("pallets_anterior"),
        p1.cast("long").alias("pallets"),
        (p1 - p0).cast("long").alias("delta_pallets"),
        t0.cast("double").alias("toneladas_anterior"),
        t1.cast("double").alias("toneladas"),
        (t1 - t0).cast("double").alias("delta_toneladas"),
    )


def monthly_average_stock(fact: DataFrame) -> DataFrame:
    """Average per month and warehouse of cut-off totals (never a sum of snapshots)."""
    t = F.col("toneladas").try_cast(_TONNES_DEC)
    month = F.date_format("fecha_corte", "yyyy-MM")
    per = shared(fact.groupBy("fecha_corte", "almacen").agg(
        F.count(F.lit(1)).alias("p"), F.coalesce(F.sum(t), F.lit(0).cast(_TONNES_DEC)).alias("t")
    ).withColumn("anio_mes", month))
    cortes = per.select("fecha_corte", "anio_mes").distinct().groupBy("anio_mes").agg(
        F.count(F.lit(1)).alias("cortes")
    )
    sums = per.groupBy("anio_mes", "almacen").agg(F.sum("p").alias("p"), F.sum("t").alias("t"))
    return sums.join(F.broadcast(cortes), "anio_mes").select(
        "anio_mes",
        "almacen",
        F.col("cortes").cast("long"),
        (F.col("p") / F.col("cortes")).alias("pallets_promedio"),
        (F.col("t").cast("double") / F.col("cortes")).alias("toneladas_promedio"),
    )


def customer_name_variants(fact: DataFrame) -> DataFrame:
    """Customer keys written with more than one name spelling."""
    pairs = fact.filter(F.col("cliente").isNotNull()).groupBy("cliente_key", "cliente").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_key = pairs.groupBy("cliente_key").agg(
        F.count(F.lit(1)).alias("variantes"),
        F.sort_array(F.collect_list("cliente")).alias("nombres"),
        F.sum("_n").alias("pallets"),
    )
    return per_key.filter(F.col("variantes") >= 2)


def product_description_conflicts(fact: DataFrame) -> DataFrame:
    """Product keys carrying more than one code spelling or description."""
    cols = ("codigo", "producto", "presentacion", "tipo_produccion")
    tuples = fact.select("producto_key", *cols).distinct()
    per_key = tuples.groupBy("producto_key").agg(
        F.count(F.lit(1)).alias("variantes"),
        F.sort_array(F.array_distinct(F.collect_list("presentacion"))).alias("presentaciones"),
        F.sort_array(F.array_distinct(F.collect_list("codigo"))).alias("codigos"),
    )
    return per_key.filter(F.col("variantes") >= 2)


def approx_distinct_lots(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (product, lot) pairs per cut-off (HyperLogLog++)."""
    pair = F.struct("producto_key", "lote")
    return fact.filter(F.col("lote").isNotNull()).groupBy("fecha_corte").agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("lotes_aprox")
    )


def approx_expiry_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to expiry per cut-off."""
    d = F.datediff("fecha_caducidad", "fecha_corte")
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return fact.filter(F.col("fecha_caducidad").isNotNull()).groupBy("fecha_corte").agg(
        q.alias("_q")
    ).select("fecha_corte", F.col("_q")[0].cast("double").alias("p50"),
             F.col("_q")[1].cast("double").alias("p90"))


def star_join(fact: DataFrame, dim_slot: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Fact rows with date and slot attributes; exactly one output row per fact row.

    Both dimensions are unique on their join key (one row per date, one per
    slot), so left joins cannot fan out. Date attributes are pure functions of
    the date: without a stored date dimension they are computed in line, which
    gives the same values without a second pass over the fact. Customer and
    product keys are not unique in their dimensions and are not joined.
    """
    if dim_date is None:
        dated = fact.select("*", *[c for c in date_attributes("fecha_corte")])
    else:
        dates = F.broadcast(dim_date.select(F.col("fecha").alias("fecha_corte"), "anio",
                                            "mes_numero", "trimestre", "semana"))
        dated = fact.join(dates, "fecha_corte", "left")
    grid = F.broadcast(dim_slot.select("ubicacion_key", "camara_orden", "es_operativa"))
    return dated.join(grid, "ubicacion_key", "left").select(
        "snapshot_row_id", "fecha_corte", "cliente_key", "producto_key", "ubicacion_key", "anio",
        "mes_numero", "trimestre", "semana", "camara_orden", "es_operativa", "pallets",
        "cantidad_cajas", "toneladas",
    )


__all__ = [name for name in dir() if not name.startswith("_")] + ["date_attributes"]

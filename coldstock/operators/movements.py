"""What happened between stock counts: stays, movements, storage days and corrections.

A report only says what stands where on its cut-off. These jobs compare cut-offs, or two
reports of one cut-off. Lines are counted per group before anything is compared, so one
customer or product may hold any share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstock.operators.analytics import cutoffs, shared

_TONNES = "decimal(28,2)"
PLACE = ("almacen", "camara", "rack", "nivel", "posicion")


def slot_dwell_time(fact: DataFrame, slots: DataFrame) -> DataFrame:
    """Stays: unbroken runs of cut-offs at which a product stood in a grid slot.

    Long stays show slow-moving stock. Pallets, lots and customers of one product in a slot
    count once; a product that leaves and comes back has two stays.
    """
    held = shared(fact.select("fecha_corte", "almacen", "ubicacion_key", "producto_key").distinct())
    # One row per cut-off: its position in the history and whether it is the last.
    in_order = Window.orderBy("fecha_corte")
    dates = held.select("fecha_corte").distinct().select(
        "fecha_corte",
        F.row_number().over(in_order).alias("n"),
        F.lead("fecha_corte").over(in_order).isNull().alias("ultimo"),
    )
    grid = F.broadcast(slots.select("ubicacion_key", "almacen"))
    on_grid = held.join(grid, ["ubicacion_key", "almacen"], "left_semi").join(F.broadcast(dates), "fecha_corte")
    of_pair = Window.partitionBy("ubicacion_key", "producto_key").orderBy("n")
    stays = on_grid.withColumn("stay", F.col("n") - F.row_number().over(of_pair))
    return stays.groupBy("ubicacion_key", "producto_key", "stay").agg(
        F.min("fecha_corte").alias("desde"),
        F.max("fecha_corte").alias("hasta"),
        F.count(F.lit(1)).alias("cortes"),
        F.bool_or("ultimo").alias("vigente"),
    ).select(
        "ubicacion_key", "producto_key", "desde", "hasta", "cortes",
        F.datediff("hasta", "desde").cast("long").alias("dias"), "vigente",
    )


def stock_movements(fact: DataFrame) -> DataFrame:
    """Pallets received, dispatched and relocated per customer since the previous cut-off.

    Pallets of one customer, product and lot are interchangeable. Of those that stayed, as
    many as possible are taken to stand where they stood; the others were relocated.
    """
    lot = ("cliente_key", "producto_key", "lote")
    step = ("fecha_corte", "fecha_anterior")
    counted = shared(fact.groupBy("fecha_corte", *lot, *PLACE).agg(F.count(F.lit(1)).alias("n")))
    steps = F.broadcast(cutoffs(counted).filter(F.col("fecha_anterior").isNotNull()))
    none = F.lit(0).cast("long")
    now = counted.join(steps, "fecha_corte").select(
        *step, *lot, *PLACE, none.alias("antes"), F.col("n").alias("ahora")
    )
    before = counted.withColumnRenamed("fecha_corte", "fecha_anterior").join(steps, "fecha_anterior").select(
        *step, *lot, *PLACE, F.col("n").alias("antes"), none.alias("ahora")
    )
    both = [F.sum("antes").alias("antes"), F.sum("ahora").alias("ahora")]
    places = now.unionByName(before).groupBy(*step, *lot, *PLACE).agg(*both)
    lots = places.groupBy(*step, *lot).agg(F.sum(F.least("antes", "ahora")).alias("en_sitio"), *both)
    change = F.col("ahora") - F.col("antes")
    return lots.groupBy(*step, "cliente_key").agg(
        F.sum("antes").alias("pallets_anterior"),
        F.sum(F.greatest(change, none)).alias("entradas"),
        F.sum(F.greatest(-change, none)).alias("salidas"),
        F.sum(F.least("antes", "ahora") - F.col("en_sitio")).alias("traslados"),
        F.sum("ahora").alias("pallets"),
    )


def fefo_breaches(fact: DataFrame) -> DataFrame:
    """Pallets dispatched although stock that expires earlier stayed behind, against first-expired, first-out.

    Pallets of one customer, product, lot and expiry are interchangeable, so they are counted,
    not matched one by one. Stock already expired at the cut-off can't be dispatched and breaks
    no rule by staying; lines without an expiry are left out.
    """
    product = ("fecha_corte", "fecha_anterior", "cliente_key", "producto_key")
    lot = ("cliente_key", "producto_key", "lote", "fecha_caducidad")
    counted = shared(fact.groupBy("fecha_corte", *lot).agg(F.count(F.lit(1)).alias("n")))
    steps = F.broadcast(cutoffs(counted).filter(F.col("fecha_anterior").isNotNull()))
    dated = counted.filter(F.col("fecha_caducidad").isNotNull())
    none = F.lit(0).cast("long")
    now = dated.join(steps, "fecha_corte").select(*product, "lote", "fecha_caducidad", none.alias("antes"), F.col("n").alias("ahora"))
    before = dated.withColumnRenamed("fecha_corte", "fecha_anterior").join(steps, "fecha_anterior").select(
        *product, "lote", "fecha_caducidad", F.col("n").alias("antes"), none.alias("ahora")
    )
    lots = now.unionByName(before).groupBy(*product, "lote", "fecha_caducidad").agg(
        F.sum("antes").alias("antes"), F.sum("ahora").alias("ahora")
    )
    waits = (F.least("antes", "ahora") > 0) & (F.col("fecha_caducidad") >= F.col("fecha_corte"))
    expiries = lots.groupBy(*product, "fecha_caducidad").agg(
        F.sum(F.greatest(F.col("antes") - F.col("ahora"), none)).alias("left"), F.bool_or(waits).alias("waits")
    )
    # One row per expiry date of a product, however many pallets it has.
    of_product = Window.partitionBy(*product)
    first = F.min(F.when(F.col("waits"), F.col("fecha_caducidad"))).over(of_product)
    return expiries.withColumn("caducidad_pendiente", first).groupBy(*product, "caducidad_pendiente").agg(
        F.sum("left").alias("salidas"),
        F.sum(F.when(F.col("fecha_caducidad") > F.col("caducidad_pendiente"), F.col("left")).otherwise(none)).alias("infracciones"),
    ).filter("infracciones > 0").select(*product, "salidas", "infracciones", "caducidad_pendiente")


def recall_register(fact: DataFrame) -> DataFrame:
    """Every lot with its customer: pallets received and dispatched, the last departure, and where the rest stand.

    A recall starts from a lot number and needs to know at once which pallets to block and who
    already got some. Counts only show net changes: a lot's falls from one cut-off to the next are
    dispatches, and what was received is those and the stock. Lines without a lot are left out.
    """
    lot = ("cliente_key", "producto_key", "lote")
    counted = shared(fact.groupBy("fecha_corte", *lot, "almacen", "ubicacion_key").agg(F.count(F.lit(1)).alias("pallets")))
    following = F.lead("fecha_corte").over(Window.orderBy("fecha_corte"))
    # One row per cut-off; the last one has none after it.
    dates = F.broadcast(counted.select("fecha_corte").distinct().withColumn("siguiente", following))
    latest = F.col("siguiente").isNull()
    place = F.when(latest, F.struct("almacen", "ubicacion_key", "pallets"))
    held = counted.filter(F.col("lote").isNotNull()).join(dates, "fecha_corte").groupBy("fecha_corte", "siguiente", *lot).agg(
        F.sum("pallets").alias("n"), F.collect_list(place).alias("lugares")
    )
    of_lot = Window.partitionBy(*lot).orderBy("fecha_corte")
    stays = F.when(F.lead("fecha_corte").over(of_lot) == F.col("siguiente"), F.lead("n").over(of_lot))
    left = F.when(latest, 0).otherwise(F.greatest(F.col("n") - F.coalesce(stays, F.lit(0)), F.lit(0)))
    return held.withColumn("left", left).groupBy(*lot).agg(
        F.sum("left").alias("despachados"),
        F.coalesce(F.sum(F.when(latest, F.col("n"))), F.lit(0)).alias("en_stock"),
        F.max(F.when(F.col("left") > 0, F.col("siguiente"))).alias("ultima_salida"),
        F.sort_array(F.flatten(F.collect_list("lugares"))).alias("lugares"),
    ).select(
        *lot, (F.col("en_stock") + F.col("despachados")).alias("recibidos"), "despachados", "en_stock", "ultima_salida", "lugares"
    )


def customer_storage_days(fact: DataFrame) -> DataFrame:
    """Pallet-days and tonne-days of each customer per calendar month, to invoice storage.

    A count stands for every day until the next one; the last count for its own day.
    """
    tonnes = F.coalesce(F.sum(F.col("toneladas").try_cast(_TONNES)), F.lit(0).cast(_TONNES))
    held = shared(fact.groupBy("fecha_corte", "cliente_key").agg(F.count(F.lit(1)).alias("p"), tonnes.alias("t")))
    following = F.lead("fecha_corte").over(Window.orderBy("fecha_corte"))
    dates = held.select("fecha_corte").distinct().select(
        "fecha_corte", F.coalesce(F.date_sub(following, 1), "fecha_corte").alias("hasta")
    )
    months = dates.withColumn(
        "mes", F.explode(F.sequence(F.trunc("fecha_corte", "MM"), F.trunc("hasta", "MM"), F.expr("interval 1 month")))
    ).select(
        "fecha_corte",
        F.date_format("mes", "yyyy-MM").alias("anio_mes"),
        (F.datediff(F.least("hasta", F.last_day("mes")), F.greatest("fecha_corte", "mes")) + 1).alias("dias"),
    )
    return held.join(F.broadcast(months), "fecha_corte").groupBy("anio_mes", "cliente_key").agg(
        F.sum(F.col("p") * F.col("dias")).alias("dias_pallet"),
        F.sum(F.col("t") * F.col("dias")).cast("double").alias("dias_tonelada"),
    )


def report_correction_diff(clean: DataFrame, superseded: DataFrame) -> DataFrame:
    """Stock lines that a later report of the same cut-off added, removed or changed.

    ``clean`` holds the clean lines of superseded reports and of the reports that replaced
    them; ``superseded`` pairs the two (``source_file``, ``ganador``, ``fecha_corte``). Lines
    are matched by product, lot and location, so a moved pallet is removed and added.
    """
    group = ("producto_key", "lote", "camara", "rack", "nivel", "posicion")
    detail = ("cliente_key", "almacen", "estado_producto", "cantidad_cajas", "toneladas", "fecha_fabricacion",
              "fecha_caducidad", "producto", "presentacion", "tipo_produccion")
    lines = clean.withColumns({
        "producto_key": F.upper("codigo"),
        "cliente_key": F.upper("cliente"),
        "toneladas": F.col("toneladas").try_cast(_TONNES),
    }).groupBy(F.col("source_file").alias("report"), *group, *detail).agg(F.count(F.lit(1)).alias("n"))
    pair = ("source_file", "ganador", "fecha_corte")
    sides = superseded.select(*pair, F.explode(F.array(
        F.struct(F.col("source_file").alias("report"), F.lit(True).alias("old")),
        F.struct(F.col("ganador").alias("report"), F.lit(False).alias("old")),
    )).alias("side")).select(*pair, "side.*")
    of = lambda old: F.coalesce(F.sum(F.when(F.col("old") == old, F.col("n"))), F.lit(0))
    compared = lines.join(sides, "report").groupBy(*pair, *group, *detail).agg(
        of(True).alias("antes"), of(False).alias("ahora")
    )

    def total(value: str, side: str) -> Column:
        held = F.when(F.col(side) > 0, F.col(value) * F.col(side))
        return F.when(F.sum(side) == 0, F.lit(0)).otherwise(F.sum(held))

    changes = compared.groupBy(*pair, *group).agg(
        F.bool_or(F.col("antes") != F.col("ahora")).alias("differs"),
        F.sum("antes").alias("filas_antes"),
        F.sum("ahora").alias("filas"),
        total("cantidad_cajas", "antes").cast("long").alias("cajas_antes"),
        total("cantidad_cajas", "ahora").cast("long").alias("cajas"),
        total("toneladas", "antes").cast("double").alias("toneladas_antes"),
        total("toneladas", "ahora").cast("double").alias("toneladas"),
    ).filter("differs")
    kind = F.when(F.col("filas_antes") == 0, "AGREGADA").when(F.col("filas") == 0, "ELIMINADA").otherwise("CAMBIADA")
    return changes.select(
        *pair, *group, kind.alias("cambio"), "filas_antes", "filas", "cajas_antes", "cajas", "toneladas_antes", "toneladas"
    )

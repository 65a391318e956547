"""Dimensions of the star schema, rebuilt in full from the fact history.

Customer, product and date members are distinct projections of the whole
fact, so members found only in a replaced cut-off disappear on the next
rebuild. The slot dimension is generated from the chamber capacities alone.
Keys of customer and product are natural (upper-cased trimmed text) and not
unique: name variants share one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstock.functions.classify import slot_key
from coldstock.functions.text import strip
from coldstock.rules import DEFAULT_RULES, Rules


def dim_customer(fact: DataFrame) -> DataFrame:
    """Distinct (cliente_key, cliente) pairs, ordered by name, nulls last."""
    return (
        fact.select("cliente_key", "cliente")
        .distinct()
        .orderBy(F.asc_nulls_last("cliente"), F.asc_nulls_last("cliente_key"))
    )


def dim_product(fact: DataFrame) -> DataFrame:
    """Distinct code and description combinations, ordered by family then code."""
    cols = ("producto_key", "codigo", "producto", "presentacion", "tipo_produccion")
    return fact.select(*cols).distinct().orderBy("producto", "codigo", "presentacion")


def date_attributes(fecha: str = "fecha"):
    """Calendar attributes of a date column, in dimension order after the date."""
    d = F.col(fecha)
    return [
        F.year(d).alias("anio"),
        F.month(d).alias("mes_numero"),
        F.date_format(d, "MMMM").alias("mes"),
        F.date_format(d, "yyyy-MM").alias("anio_mes"),
        F.concat(F.lit("T"), F.quarter(d).cast("string")).alias("trimestre"),
        F.weekofyear(d).alias("semana"),
        F.dayofmonth(d).alias("dia"),
    ]


def dim_date(fact: DataFrame) -> DataFrame:
    """Observed cut-off dates only, ascending, with calendar attributes.

    The week is ISO-8601 while the year is the calendar year, so 2025-12-29 is
    week 1 of 2025. Month names are English.
    """
    dates = fact.select(F.col("fecha_corte").alias("fecha")).distinct()
    return dates.select(
        F.date_format("fecha", "yyyyMMdd").alias("fecha_key"), "fecha", *date_attributes("fecha")
    ).orderBy("fecha")


def dim_slot(capacity: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every physical slot: racks x levels x positions of each chamber, from 1.

    The grid is generated from the capacity table, independent of the facts.
    """
    def one_to(n: str):
        return F.explode(
            F.when(F.col(n) >= 1, F.sequence(F.lit(1).cast("long"), F.col(n).cast("long")))
            .otherwise(F.array().cast("array<bigint>"))
        )

    grid = (
        capacity.select(
            "camara", "racks", "niveles", "posiciones", "camara_orden", "es_operativa",
            "es_estructural",
        )
        .withColumn("rack", one_to("racks"))
        .withColumn("nivel", one_to("niveles"))
        .withColumn("posicion", one_to("posiciones"))
    )
    return grid.select(
        slot_key(strip("camara"), "rack", "nivel", "posicion", rules).alias("ubicacion_key"),
        F.lit(rules.home_warehouse).alias("almacen"),
        "camara",
        "rack",
        "nivel",
        "posicion",
        "camara_orden",
        "es_operativa",
        "es_estructural",
    ).orderBy("camara_orden", "rack", "nivel", "posicion")

"""Searches for one lot leave most of a table unread."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstock import schemas
from coldstock.operators import movements
from coldstock.sinks import warehouse as W

D1, D2, D3, D4 = (dt.date(2026, 1, d) for d in (5, 8, 11, 14))


@pytest.fixture
def plain_plans(spark):
    """Plans that keep the figures of their scans in place, and small row groups."""
    settings = {"spark.sql.adaptive.enabled": "false", "parquet.block.size": "20000"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def rows_scanned(df: DataFrame) -> tuple[int, int]:
    """How many rows ``df`` has and how many its scans gave before filters."""
    found = len(df.collect())
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return found, sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_lot_is_found_in_the_fact_without_reading_most_of_it(spark, scratch, plain_plans):
    n = 40_000
    values = {
        "fecha_corte": F.when(F.col("id") % 2 == 0, F.lit(D1)).otherwise(F.lit(D2)),
        "cliente_key": F.concat(F.lit("C"), (F.col("id") % 7).cast("string")),
        "producto_key": F.concat(F.lit("P"), (F.col("id") % 101).cast("string")),
        "lote": F.sha1(F.col("id").cast("string")),
    }
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.FACT]
    W.write_fact_partitions(spark.range(0, n, 1, 2).select(*columns), f"{scratch}/fact")
    fact = W.read_fact_history(spark, f"{scratch}/fact")
    assert rows_scanned(fact) == (n, n)
    lot = fact.filter(F.col("lote") == fact.filter("cliente_key = 'C3'").first().lote)
    found, read = rows_scanned(lot)
    assert found == 1 and read < n / 10
    found, read = rows_scanned(fact.filter("cliente_key = 'C3'"))
    assert found == sum(i % 7 == 3 for i in range(n)) and read < n / 2


def test_register_of_lots(spark, scratch):
    schema = "fecha_corte date, cliente_key string, producto_key string, lote string, almacen string, ubicacion_key string"
    held = {
        ("A", "P", "L1", "HOME", "S1"): (3, 1, 0, 2),  # five received, three left; the last ones by D3
        ("A", "P", "L1", "HOME", None): (0, 0, 0, 1),
        ("A", "P", "l1", "OUT", None): (0, 2, 2, 0),  # another lot: case matters
        (None, "P", "L1", None, "S2"): (1, 1, 1, 1),
        ("A", "P", None, "HOME", "S1"): (1, 1, 1, 1),
    }
    days = (D1, D2, D3, D4)
    lines = [(d, *lot) for lot, counts in held.items() for d, n in zip(days, counts, strict=True) for _ in range(n)]
    W.write_recall_register(movements.recall_register(spark.createDataFrame(lines, schema)), f"{scratch}/register")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in spark.read.parquet(f"{scratch}/register").collect()}
    assert found == {
        ("A", "P", "L1"): (6, 3, 3, D3, [("HOME", None, 1), ("HOME", "S1", 2)]),
        ("A", "P", "l1"): (2, 2, 0, D4, []),
        (None, "P", "L1"): (1, 0, 1, None, [(None, "S2", 1)]),
    }


def test_a_lot_is_found_in_the_register_without_reading_most_of_it(spark, scratch, plain_plans):
    lots = spark.range(30_000).select(
        F.lit("A").alias("cliente_key"), F.lit("P").alias("producto_key"), F.sha1(F.col("id").cast("string")).alias("lote")
    )
    W.write_recall_register(lots.withColumn("lugares", F.array("lote")), f"{scratch}/register")
    register = spark.read.parquet(f"{scratch}/register")
    found, read = rows_scanned(register.filter(F.col("lote") == F.sha1(F.lit("77"))))
    assert found == 1 and read <= 2000

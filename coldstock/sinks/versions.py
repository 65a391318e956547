"""Versions of the warehouse: each load publishes all its tables at once.

Every load writes into folders of its own, which never change afterwards::

    fact_inventario/carga=ID/fecha_corte=YYYY-MM-DD/    control/carga=ID/    dim_*/carga=ID/
    versions/1/, versions/2/, ...

A version is a list of the folders that make up the six tables. A load writes only the cut-offs
that it wins; its version takes all others from earlier loads. Spark adds the list's success
marker last, in one step, and only lists with the marker count. So a reader sees all tables of
one version, a load that stops anywhere leaves the last version as it was, and earlier versions
stay readable. Folders of stopped loads belong to no version and may be deleted.

One load runs at a time. If two do, both write the same next version and the later one fails.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock import schemas
from coldstock.sinks.warehouse import DIMENSION_TABLES, Warehouse
from coldstock.sources.ledger import exists, names

FACT, LEDGER = "fact_inventario", "control"
SCHEMAS = {
    FACT: schemas.FACT,
    "dim_cliente": schemas.DIM_CUSTOMER,
    "dim_producto": schemas.DIM_PRODUCT,
    "dim_fecha": schemas.DIM_DATE,
    "dim_ubicacion": schemas.DIM_SLOT,
    LEDGER: schemas.LEDGER,
}


class Part(NamedTuple):
    """A folder of a table: the load that wrote it and, for the fact, the cut-off."""

    tabla: str
    carga: str
    fecha_corte: str | None = None


@dataclass(frozen=True)
class LoadFolders(Warehouse):
    """Where one load writes."""

    load: str

    @property
    def fact_path(self) -> str:
        return self.dim_path(FACT)

    @property
    def review_path(self) -> str:
        return self.dim_path("review")

    @property
    def ledger_path(self) -> str:
        return self.dim_path(LEDGER)

    def dim_path(self, name: str) -> str:
        return f"{self.root}/{name}/carga={self.load}"


@dataclass(frozen=True)
class Versions:
    """The published versions under one folder. Version 0 has no rows."""

    root: str

    def new_load(self) -> LoadFolders:
        return LoadFolders(self.root, uuid.uuid4().hex)

    def _started(self, spark: SparkSession) -> list[int]:
        return sorted(map(int, names(spark, f"{self.root}/versions/*")))

    def published(self, spark: SparkSession) -> list[int]:
        return [n for n in self._started(spark) if exists(spark, f"{self.root}/versions/{n}/_SUCCESS")]

    def latest(self, spark: SparkSession) -> int:
        started = reversed(self._started(spark))
        return next((n for n in started if exists(spark, f"{self.root}/versions/{n}/_SUCCESS")), 0)

    def parts(self, spark: SparkSession, version: int) -> list[Part]:
        """The folders of a version: one for each cut-off, dimension and load."""
        if not version:
            return []
        rows = spark.read.schema("tabla string, carga string, fecha_corte string").json(f"{self.root}/versions/{version}")
        return [Part(*x) for x in rows.collect()]

    def read_parts(self, spark: SparkSession, table: str, parts: list[Part]) -> DataFrame:
        """The rows of ``table`` in the given folders."""
        base = f"{self.root}/{table}"
        folders = [f"{base}/carga={x.carga}" + f"/fecha_corte={x.fecha_corte}" * bool(x.fecha_corte) for x in parts if x.tabla == table]
        if not folders:
            return spark.createDataFrame([], SCHEMAS[table])
        stored = spark.read.schema(SCHEMAS[table]).option("basePath", base).parquet(*folders)
        return stored.select(*SCHEMAS[table].fieldNames())

    def read(self, spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
        """A table as a version has it, the latest by default."""
        return self.read_parts(spark, table, self.parts(spark, self.latest(spark) if version is None else version))

    def publish(self, spark: SparkSession, parts: list[Part]) -> int:
        """Make ``parts`` the next version, visible as a whole or not at all."""
        version = max(self._started(spark), default=0) + 1
        rows = spark.createDataFrame(parts, "tabla string, carga string, fecha_corte string")
        rows.coalesce(1).write.json(f"{self.root}/versions/{version}")
        return version

    def changes(self, spark: SparkSession) -> DataFrame:
        """Per version and table: its rows, and the rows that came and went since the version before.

        Folders that both versions share are counted but not compared.
        """
        out, before = None, []
        for version in self.published(spark):
            parts = self.parts(spark, version)
            for table in (FACT, *DIMENSION_TABLES, LEDGER):
                added = self.read_parts(spark, table, [x for x in parts if x not in before]).withColumn("_n", F.lit(1))
                gone = self.read_parts(spark, table, [x for x in before if x not in parts]).withColumn("_n", F.lit(-1))
                change = added.union(gone).groupBy(*SCHEMAS[table].fieldNames()).agg(F.sum("_n").alias("_n"))
                total = self.read_parts(spark, table, parts).agg(F.count("*").alias("filas"))
                differ = change.agg(
                    F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).alias("altas"),
                    F.coalesce(-F.sum(F.least("_n", F.lit(0))), F.lit(0)).alias("bajas"),
                )
                # One row each.
                one = total.join(F.broadcast(differ)).select(F.lit(version).cast("long").alias("version"), F.lit(table).alias("tabla"), "filas", "altas", "bajas")
                out = one if out is None else out.union(one)
            before = parts
        return spark.createDataFrame([], "version long, tabla string, filas long, altas long, bajas long") if out is None else out

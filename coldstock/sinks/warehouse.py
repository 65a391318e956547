"""The star-schema warehouse on storage: fact partitions, dimensions, review export.

Layout under one root folder::

    fact_inventario/fecha_corte=YYYY-MM-DD/part-*.parquet
    dim_cliente/  dim_producto/  dim_fecha/  dim_ubicacion/
    members/dim_cliente/fecha_corte=YYYY-MM-DD/   (and dim_producto: who is in which cut-off)
    review/archivo=inventario_DD-MM-YYYY/part-*.csv
    control/part-*.csv      (the load ledger, appended per run)

Writes are idempotent: a fact partition or review folder is replaced only for
the cut-offs being written (dynamic partition overwrite), and dimensions are
replaced whole. Plain Parquet gives no cross-table transaction, so the load
writes the ledger last; a rerun after a failure rewrites the same partitions
and converges.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from coldstock import rules as R
from coldstock import schemas
from coldstock.operators import dimensions
from coldstock.operators.fact import empty_fact
from coldstock.sources.ledger import exists, names

# A text that no spreadsheet cell can hold. Read as null instead of the empty text, it keeps
# empty texts (quoted in the file) apart from missing ones (nothing there).
NO_CELL = "\0"
DIMENSION_TABLES = ("dim_cliente", "dim_producto", "dim_fecha", "dim_ubicacion")
MEMBERS = {"dim_cliente": schemas.DIM_CUSTOMER, "dim_producto": schemas.DIM_PRODUCT}


@dataclass(frozen=True)
class Warehouse:
    root: str

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact_inventario"

    @property
    def review_path(self) -> str:
        return f"{self.root}/review"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/control"

    def dim_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def members_path(self, name: str) -> str:
        return f"{self.root}/members/{name}"


def write_fact_partitions(fact: DataFrame, path: str) -> None:
    """Replace the partitions of the cut-offs present in ``fact``; keep all others.

    Rows arrive hash-partitioned by (report, bucket) from the numbering step,
    and a report has one cut-off, so a task writes one folder per report it holds.

    Files are sorted by customer and product and carry Bloom filters on the lot, so a search for
    any of the three skips the parts of the history that can't hold it. The sort is the one that
    writing partitions needs anyway.
    """
    (
        fact.select(*schemas.FACT_NAMES)
        .sortWithinPartitions("fecha_corte", "cliente_key", "producto_key")
        .write.mode("overwrite")
        .option("parquet.bloom.filter.enabled#lote", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fecha_corte")
        .parquet(path)
    )


def read_fact_history(spark: SparkSession, path: str) -> DataFrame:
    """All fact rows across partitions, with the fixed 27-column schema.

    A missing or empty folder gives no rows with the same schema. The
    partition folder supplies ``fecha_corte`` as a date, so filters on it
    prune partitions.
    """
    if not exists(spark, path):
        return empty_fact(spark)
    df = spark.read.schema(schemas.FACT).option("basePath", path).parquet(path)
    return df.select(*schemas.FACT_NAMES)


def write_table(df: DataFrame, path: str) -> None:
    """Full overwrite of one table (Snappy Parquet)."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_recall_register(register: DataFrame, path: str) -> None:
    """Write the register of lots in the order of their numbers, replacing the old one.

    A search for one lot then reads the few pages that can hold it. Products and customers take
    part in the order, so that a lot number which everyone uses doesn't end up in one task.
    """
    order = ("lote", "producto_key", "cliente_key")
    (
        register.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("parquet.page.row.count.limit", 1000)
        .parquet(path)
    )


def rebuild_dimensions(fact: DataFrame, capacity: DataFrame, wh: Warehouse,
                       rules: R.Rules = R.DEFAULT_RULES) -> dict[str, str]:
    """Rebuild the four dimensions from the whole fact and write them, replacing old ones."""
    tables = {
        "dim_cliente": dimensions.dim_customer(fact),
        "dim_producto": dimensions.dim_product(fact),
        "dim_fecha": dimensions.dim_date(fact),
        "dim_ubicacion": dimensions.dim_slot(capacity, rules),
    }
    for name, df in tables.items():
        write_table(df, wh.dim_path(name))
    return {name: wh.dim_path(name) for name in tables}


def update_dimensions(spark: SparkSession, written: list[date], capacity: DataFrame, wh: Warehouse,
                      rules: R.Rules = R.DEFAULT_RULES) -> None:
    """Bring the dimensions up to date after the cut-offs ``written`` were replaced.

    The customers and products of each cut-off are kept beside the fact. Only those of the
    written cut-offs are read from the fact anew, and of any that were never kept; the
    dimensions are the distinct members over all cut-offs, equal to a rebuild from all history.
    """
    dates = lambda path: {x.split("=")[1] for x in names(spark, f"{path}/fecha_corte=*")}
    for name, schema in MEMBERS.items():
        path = wh.members_path(name)
        new = dates(wh.fact_path) - dates(path) | {d.isoformat() for d in written}
        if new:
            fact = read_fact_history(spark, wh.fact_path).filter(F.col("fecha_corte").isin([date.fromisoformat(d) for d in new]))
            members = fact.select("fecha_corte", *schema.fieldNames()).distinct()
            members.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fecha_corte").parquet(path)
    kept = {n: _members(spark, wh, n) for n in MEMBERS}
    write_table(dimensions.dim_customer(kept["dim_cliente"]), wh.dim_path("dim_cliente"))
    write_table(dimensions.dim_product(kept["dim_producto"]), wh.dim_path("dim_producto"))
    write_table(dimensions.dim_date(kept["dim_cliente"]), wh.dim_path("dim_fecha"))
    write_table(dimensions.dim_slot(capacity, rules), wh.dim_path("dim_ubicacion"))


def _members(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    schema = StructType([*MEMBERS[name].fields, StructField("fecha_corte", DateType())])
    if not exists(spark, wh.members_path(name)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(wh.members_path(name))


def dimension_row_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per dimension table with its row count, read back from storage."""
    parts = [
        spark.read.parquet(wh.dim_path(n)).agg(F.count(F.lit(1)).alias("filas"))
        .select(F.lit(n).alias("tabla"), "filas")
        for n in DIMENSION_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def in_sheet_order(rows: DataFrame, order: str = "sheet_row") -> DataFrame:
    """Rows range partitioned by cut-off and sheet order, as the review export is written.

    Spark reads the rows once more to find the ranges, so apply this to stored rows, before
    they are cleaned.
    """
    return rows.repartitionByRange("fecha_corte", order)


def write_review_export(clean: DataFrame, path: str, order: str = "sheet_row") -> None:
    """One CSV folder per cut-off (``archivo=inventario_DD-MM-YYYY``), display headers.

    Only the folders of the cut-offs written are replaced. ``order`` is the
    sheet-order column (``sheet_row`` of clean lines, or ``source_row_num`` of
    fact rows, which numbers kept lines in sheet order). Pass lines that come from
    :func:`in_sheet_order`: a large report then spreads over many tasks and its
    part files, read in name order, follow sheet order.
    """
    named = clean.withColumn(
        "archivo", F.concat(F.lit("inventario_"), F.date_format("fecha_corte", "dd-MM-yyyy"))
    )
    out = (
        named.sortWithinPartitions("archivo", order)
        .select(
            "archivo",
            *[F.col(c).alias(R.REVIEW_HEADERS[c]) for c in schemas.CLEAN_NAMES],
        )
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", 1_000_000)
        .partitionBy("archivo")
        .csv(path)
    )


def read_review_export(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every review folder, typed, with ``archivo`` from the folder name."""
    from pyspark.sql.types import StringType, StructField, StructType

    display = StructType(
        [StructField(R.REVIEW_HEADERS[n], t, True) for n, t in schemas.CLEAN_COLUMNS]
        + [StructField("archivo", StringType(), True)]
    )
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", NO_CELL)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .schema(display)
        .csv(path)
    )
    return df.select(
        "archivo", *[F.col(R.REVIEW_HEADERS[n]).alias(n) for n in schemas.CLEAN_NAMES]
    )

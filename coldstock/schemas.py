"""Fixed schemas of the raw, clean, fact, dimension and ledger tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_CELLS = (
    "fecha_actualizacion",
    "empresa",
    "almacen_raw",
    "ubicacion",
    "codigo",
    "cantidad",
    "peso_kg",
    "lote",
    "fecha_caducidad",
    "fecha_fabricacion",
    "producto_raw",
)

RAW_ROWS = StructType(
    [StructField("source_file", StringType(), False), StructField("sheet_row", LongType(), False)]
    + [StructField(c, StringType(), True) for c in RAW_CELLS]
)

LISTING = StructType(
    [
        StructField("path", StringType(), False),
        StructField("source_file", StringType(), False),
        StructField("byte_size", LongType(), False),
        StructField("landed_at", TimestampNTZType(), False),
        StructField("header", ArrayType(StringType()), True),
        StructField("read_error", StringType(), True),
    ]
)

CLEAN_COLUMNS = (
    ("fecha_corte", DateType()),
    ("cliente", StringType()),
    ("almacen", StringType()),
    ("estado_producto", StringType()),
    ("camara", StringType()),
    ("rack", LongType()),
    ("nivel", LongType()),
    ("posicion", LongType()),
    ("codigo", StringType()),
    ("cantidad_cajas", LongType()),
    ("toneladas", DoubleType()),
    ("lote", StringType()),
    ("fecha_fabricacion", DateType()),
    ("fecha_caducidad", DateType()),
    ("producto", StringType()),
    ("presentacion", StringType()),
    ("tipo_produccion", StringType()),
)
CLEAN_NAMES = tuple(n for n, _ in CLEAN_COLUMNS)

FACT_EXTRA = (
    ("fecha_key", StringType()),
    ("cliente_key", StringType()),
    ("producto_key", StringType()),
    ("ubicacion_key", StringType()),
    ("almacen_grupo", StringType()),
    ("tipo_ubicacion", StringType()),
    ("pallets", LongType()),
    ("source_file", StringType()),
    ("source_row_num", LongType()),
    ("snapshot_row_id", StringType()),
)
FACT = StructType([StructField(n, t, True) for n, t in CLEAN_COLUMNS + FACT_EXTRA])
FACT_NAMES = tuple(f.name for f in FACT.fields)

# Gate statistics of a report's rows, per bucket of sheet rows.
BUCKET_STATS = StructType(
    [StructField("source_file", StringType())]
    + [StructField(c, LongType()) for c in ("bucket", "filas", "filas_con_codigo", "fila_fecha")]
    + [StructField("primera_fecha", DateType())]
    + [StructField(c, LongType()) for c in ("negativos", "filas_malas")]
)

LEDGER_COLUMNS = (
    "archivo_original",
    "fecha_archivo",
    "fecha_procesamiento",
    "estado",
    "archivo_excel_salida",
    "archivo_csv_salida",
    "observacion",
)
LEDGER = StructType([StructField(c, StringType(), True) for c in LEDGER_COLUMNS])

DIM_CUSTOMER = StructType(
    [StructField("cliente_key", StringType(), True), StructField("cliente", StringType(), True)]
)
DIM_PRODUCT = StructType(
    [
        StructField(c, StringType(), True)
        for c in ("producto_key", "codigo", "producto", "presentacion", "tipo_produccion")
    ]
)
DIM_DATE = StructType(
    [
        StructField("fecha_key", StringType(), True),
        StructField("fecha", DateType(), True),
        StructField("anio", IntegerType(), True),
        StructField("mes_numero", IntegerType(), True),
        StructField("mes", StringType(), True),
        StructField("anio_mes", StringType(), True),
        StructField("trimestre", StringType(), True),
        StructField("semana", IntegerType(), True),
        StructField("dia", IntegerType(), True),
    ]
)
DIM_SLOT = StructType(
    [
        StructField("ubicacion_key", StringType(), True),
        StructField("almacen", StringType(), True),
        StructField("camara", StringType(), True),
        StructField("rack", LongType(), True),
        StructField("nivel", LongType(), True),
        StructField("posicion", LongType(), True),
        StructField("camara_orden", LongType(), True),
        StructField("es_operativa", LongType(), True),
        StructField("es_estructural", LongType(), True),
    ]
)
CAPACITY = StructType(
    [StructField("camara", StringType(), False)]
    + [
        StructField(c, LongType(), False)
        for c in ("racks", "niveles", "posiciones", "camara_orden", "es_operativa", "es_estructural")
    ]
)

"""Business rules of the stock loader, as parameters.

Every keyword list, label map and message that decides a result lives here, so
that a deployment for another warehouse changes data, not code. The defaults
reproduce the behaviour documented in the README.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Required headers of a stock report, in the order the rejection message lists them.
REQUIRED_HEADERS = (
    "Fecha Actualización",
    "Empresa",
    "Almacén",
    "Ubicación",
    "Código",
    "Cantidad",
    "Presentación",
    "Lote",
    "Fecha Caducidad",
    "Fecha Fabricación",
    "Producto",
)

# Workbook header -> column name of the raw row table, in the same order.
HEADER_TO_COLUMN = {
    "Fecha Actualización": "fecha_actualizacion",
    "Empresa": "empresa",
    "Almacén": "almacen_raw",
    "Ubicación": "ubicacion",
    "Código": "codigo",
    "Cantidad": "cantidad",
    "Presentación": "peso_kg",
    "Lote": "lote",
    "Fecha Caducidad": "fecha_caducidad",
    "Fecha Fabricación": "fecha_fabricacion",
    "Producto": "producto_raw",
}

# Display headers of the review export, one per clean column, in column order.
REVIEW_HEADERS = {
    "fecha_corte": "FECHA CORTE",
    "cliente": "CLIENTE",
    "almacen": "ALMACÉN",
    "estado_producto": "ESTADO PRODUCTO",
    "camara": "CÁMARA",
    "rack": "RACK",
    "nivel": "NIVEL",
    "posicion": "POSICIÓN",
    "codigo": "CÓDIGO",
    "cantidad_cajas": "CANTIDAD CAJAS",
    "toneladas": "TONELADAS",
    "lote": "LOTE",
    "fecha_fabricacion": "FECHA FABRICACIÓN",
    "fecha_caducidad": "FECHA CADUCIDAD",
    "producto": "PRODUCTO",
    "presentacion": "PRESENTACIÓN",
    "tipo_produccion": "TIPO PRODUCCIÓN",
}

# Ledger states and fixed messages.
PROCESSED = "PROCESADO"
ERROR = "ERROR"
ERROR_NEGATIVES = "ERROR_NEGATIVOS"
MSG_MISSING_COLUMNS = "Faltan columnas: "
MSG_NO_DATE = "No se encontraron fechas válidas en 'Fecha Actualización'"
MSG_NEGATIVES = "Valores negativos detectados. Corregir Excel original."
MSG_NOT_WHOLE = "Valores no enteros o fuera de rango en Cantidad, Rack, Nivel o Posición"
MSG_EMPTY_SNAPSHOT = "El snapshot está vacío; no se escribe la partición"
MSG_OK = "OK"


@dataclass(frozen=True)
class Rules:
    """Classification and validation parameters of one warehouse operator."""

    # Home warehouse: its name, and the keyword that marks it in the raw text.
    home_warehouse: str = "VELNORA"
    # Ordered (keyword, normalised name) rules for the warehouse text; first hit wins.
    warehouse_rules: tuple[tuple[str, str], ...] = (
        ("VELNORA", "VELNORA"),
        ("QUELTAFRIO", "QUELTAFRIO"),
        ("GLACIO", "GLACIO COLD"),
    )
    # Keyword that, together with the home keyword, marks stock under repacking.
    repack_keyword: str = "REEMPAQUE"
    status_repack: str = "REEMPAQUE"
    status_available: str = "DISPONIBLE"
    home_group: str | None = None
    external_group: str = "EXTERNOS"
    # Product families in rule order (not position in the text); accents matter.
    families: tuple[str, ...] = ("MANGO", "PALTA", "FRESA", "PIÑA", "MARACUYA", "GRANADA")
    other_family: str = "OTROS"
    # Words that mark organic production, and the two production labels.
    organic_words: tuple[str, ...] = ("ORGANICO", "ORGÁNICO")
    organic_label: str = "ORGÁNICO"
    conventional_label: str = "CONVENCIONAL"
    # Whole words removed from the pack description.
    production_words: tuple[str, ...] = ("ORGANICO", "ORGÁNICO", "CONVENCIONAL")
    # Exact-match chamber relabelling; anything else passes through unchanged.
    chamber_labels: dict[str, str] = field(
        default_factory=lambda: {
            "01": "CÁMARA 01",
            "02": "CÁMARA 02",
            "03": "CÁMARA 03",
            "RECEPCION": "RECEPCIÓN",
            "Recepcion": "RECEPCIÓN",
            "RECEPCIÓN": "RECEPCIÓN",
        }
    )
    chamber_prefix: str = "CÁMARA"
    reception_label: str = "RECEPCIÓN"
    # Code cell values (after trimming) that mean "no code"; compared case-sensitively.
    no_code_tokens: tuple[str, ...] = ("", "nan", "None")
    required_headers: tuple[str, ...] = REQUIRED_HEADERS
    # Landing area: reports sit directly under this prefix of the listing's path.
    landing_prefix: str = "landing/"
    report_suffix: str = ".xlsx"
    lock_prefix: str = "~$"

    @property
    def home_group_name(self) -> str:
        return self.home_group or self.home_warehouse


DEFAULT_RULES = Rules()

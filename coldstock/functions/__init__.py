"""Column expressions shared by the operators: parsing and classification."""

from coldstock.functions.classify import (
    chamber_label,
    location_type,
    pack_description,
    product_family,
    production_type,
    slot_key,
    stock_status,
    warehouse_group,
    warehouse_name,
)
from coldstock.functions.dates import day_first_date, update_date
from coldstock.functions.text import (
    as_long,
    box_count,
    has_code,
    is_whole_long,
    location_part,
    number,
    strip,
    tonnes,
    tonnes_sum,
)

__all__ = [
    "as_long",
    "box_count",
    "chamber_label",
    "day_first_date",
    "has_code",
    "is_whole_long",
    "location_part",
    "location_type",
    "number",
    "pack_description",
    "product_family",
    "production_type",
    "slot_key",
    "stock_status",
    "strip",
    "tonnes",
    "tonnes_sum",
    "update_date",
    "warehouse_group",
    "warehouse_name",
]

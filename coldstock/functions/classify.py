"""Rule-driven classification of warehouses, products and locations.

Each rule list in :class:`coldstock.rules.Rules` folds into one ``when`` chain,
so the classifiers stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldstock.functions.text import WHITE_SPACE, col_, strip
from coldstock.rules import DEFAULT_RULES, Rules

# Letters and digits delimit whole words (Unicode-aware).
_WORD_BEFORE = r"(?<![\p{L}\p{N}])"
_WORD_AFTER = r"(?![\p{L}\p{N}])"


def _first_hit(text: Column, rules: tuple[tuple[str, str], ...], default: Column) -> Column:
    """Value of the first (keyword, value) rule whose keyword is a substring of text."""
    out = default
    for keyword, value in reversed(rules):
        out = F.when(text.contains(keyword), F.lit(value)).otherwise(out)
    return out


def warehouse_name(almacen_raw: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Normalised warehouse: first keyword rule hit, else the trimmed text as typed."""
    r = strip(almacen_raw)
    return _first_hit(F.upper(r), rules.warehouse_rules, r)


def stock_status(almacen_raw: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Repacking when the raw warehouse names the home warehouse and the repack keyword."""
    u = F.upper(strip(almacen_raw))
    repack = u.contains(rules.home_warehouse) & u.contains(rules.repack_keyword)
    return F.when(repack, F.lit(rules.status_repack)).otherwise(F.lit(rules.status_available))


def warehouse_group(almacen: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Home group when the normalised warehouse is the home one, else external."""
    is_home = F.upper(col_(almacen)) == F.lit(rules.home_warehouse)
    return F.when(is_home, F.lit(rules.home_group_name)).otherwise(F.lit(rules.external_group))


def product_family(producto_raw: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """First family keyword (in rule order) contained in the upper-cased name."""
    u = F.upper(strip(producto_raw))
    return _first_hit(u, tuple((f, f) for f in rules.families), F.lit(rules.other_family))


def production_type(producto_raw: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    u = F.upper(strip(producto_raw))
    organic = F.lit(False)
    for word in rules.organic_words:
        organic = organic | u.contains(word)
    return F.when(organic, F.lit(rules.organic_label)).otherwise(F.lit(rules.conventional_label))


def pack_description(
    producto_raw: str | Column, family: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Trimmed product name without its family prefix and production words, spaces collapsed.

    Matching ignores case; the remaining text keeps its case and may be empty.
    """
    p = col_(producto_raw)
    # Remove the family label when the name starts with it (one literal pattern per family).
    without_family = p
    for fam in reversed((*rules.families, rules.other_family)):
        pattern = r"(?iU)^\Q" + fam + r"\E\s*"
        without_family = F.when(
            family == F.lit(fam), F.regexp_replace(p, pattern, "")
        ).otherwise(without_family)
    words = "|".join(rf"\Q{w}\E" for w in rules.production_words)
    no_words = F.regexp_replace(without_family, rf"(?iU){_WORD_BEFORE}(?:{words}){_WORD_AFTER}", "")
    return F.trim(F.regexp_replace(no_words, r"(?U)\s+", " "))


def chamber_label(first_part: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Exact-match relabelling of the chamber part; other values pass unchanged."""
    labels = F.create_map(*[F.lit(x) for kv in rules.chamber_labels.items() for x in kv])
    return F.coalesce(F.try_element_at(labels, first_part), first_part)


def slot_key(
    camara: str | Column,
    rack: str | Column,
    nivel: str | Column,
    posicion: str | Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Storage-slot key such as CAM03-R016-N03-P04, or null, of trimmed texts.

    Needs an upper-cased chamber starting with the chamber prefix and all three
    numbers. The chamber number is left-padded to two characters, never cut.
    """
    c = F.upper(col_(camara))
    num = F.btrim(F.replace(c, F.lit(rules.chamber_prefix), F.lit("")), F.lit(WHITE_SPACE))
    num = F.lpad(num, F.greatest(F.lit(2), F.length(num)), "0")
    guard = (
        c.startswith(rules.chamber_prefix)
        & col_(rack).isNotNull()
        & col_(nivel).isNotNull()
        & col_(posicion).isNotNull()
    )
    key = F.format_string("CAM%s-R%03d-N%02d-P%02d", num, col_(rack), col_(nivel), col_(posicion))
    return F.when(guard, key)


def location_type(
    ubicacion_key: str | Column,
    camara: str | Column,
    almacen: str | Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """POSICION with a key, RECEPCION at reception, EXTERNO off the home warehouse; of trimmed texts."""
    c = F.upper(col_(camara))
    home = F.upper(col_(almacen)).eqNullSafe(F.lit(rules.home_warehouse))
    return (
        F.when(col_(ubicacion_key).isNotNull(), F.lit("POSICION"))
        .when(F.coalesce(c == F.lit(rules.reception_label), F.lit(False)), F.lit("RECEPCION"))
        .when(~home, F.lit("EXTERNO"))
        .otherwise(F.lit("SIN_UBICACION"))
    )

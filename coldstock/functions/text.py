"""Text and number parsing as native column expressions.

Report cells arrive as text exactly as typed. These helpers never throw on bad
input (ANSI mode is on, and Catalyst may evaluate a projection on rows that a
later join would discard), so every conversion is a guarded or ``try_`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldstock.rules import DEFAULT_RULES, Rules

# Unicode white space (the White_Space property): ASCII controls 9-13, space,
# next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A plain decimal number between white space: sign, digits with optional decimals or .digits, exponent.
_NUMBER = rf"^[{WHITE_SPACE}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[{WHITE_SPACE}]*$"

# Largest magnitudes that still fit a signed 64-bit integer, as doubles.
LONG_MIN_DOUBLE = -9.223372036854775808e18
LONG_LIMIT_DOUBLE = 9.223372036854775808e18


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Trim white space, no-break space included; null stays null.

    Searching all white space for the characters at both ends is slow, so texts that start and
    end with a visible ASCII character stay as they are.
    """
    t = col_(c)
    bare = t.between("!", "~") & F.substring(t, -1, 1).between("!", "~")
    return F.when(bare, t).otherwise(F.btrim(t, F.lit(WHITE_SPACE)))


def remove_spaces(c: str | Column) -> Column:
    """Remove every white-space character, inner ones included."""
    return F.translate(col_(c), WHITE_SPACE, "")


def number(c: str | Column) -> Column:
    """Parse trimmed text as a double when it is a plain decimal number, else null.

    ``'1,200'``, ``'s/d'``, ``'N/A'``, ``'inf'`` and ``''`` give null.
    """
    return F.regexp_extract(col_(c), _NUMBER, 1).try_cast("double")


def box_count(c: str | Column) -> Column:
    """Box count: all white space removed first, so ``'1 200'`` is 1200."""
    return number(remove_spaces(c))


def numbers(*texts: str | Column) -> Column:
    """Several texts parsed as by :func:`number`, as one array."""
    return F.array(*[number(t) for t in texts])


def tonnes(kg: Column) -> Column:
    """Kilograms to tonnes rounded to two decimals, halves to even on the double."""
    return F.rint(kg / 1000 * 100) / 100


def as_long(x: Column) -> Column:
    """Whole double to bigint; null when fractional or outside the 64-bit range."""
    return F.when(is_whole_long(x), x.try_cast("long"))


def is_whole_long(x: Column) -> Column:
    return (F.floor(x) == x) & (x >= F.lit(LONG_MIN_DOUBLE)) & (x < F.lit(LONG_LIMIT_DOUBLE))


def has_code(codigo: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when the trimmed code is a real code (not null, '', 'nan' or 'None')."""
    t = strip(codigo)
    return F.coalesce(~t.isin(*rules.no_code_tokens), F.lit(False))


def location_parts(ubicacion: str | Column) -> Column:
    """The location split on commas (an array of untrimmed parts; null for a null location)."""
    return F.split(col_(ubicacion), ",")


def location_part(ubicacion: str | Column, i: int) -> Column:
    """The i-th (0-based) comma-separated part of the location, trimmed."""
    return part(location_parts(ubicacion), i)


def part(parts: str | Column, i: int) -> Column:
    """The i-th (0-based) element of a split location, trimmed; null when absent."""
    return strip(F.get(col_(parts), i))


def tonnes_sum(c: str | Column) -> Column:
    """Sum of tonnes exactly at two decimals, returned as double; nulls ignored."""
    return F.sum(col_(c).try_cast("decimal(28,2)")).cast("double")

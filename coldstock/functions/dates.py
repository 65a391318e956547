"""Date parsing of report cells written in mixed formats.

Each cell is trimmed. A time of day may follow the date after a space and is
ignored; other text there makes the cell no date. Formats are tried per value, in a fixed precedence, and an impossible
calendar date such as 31/02/2027 gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldstock.functions.text import col_, strip

_TIME = r"(?: +\d{1,2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?: ?[AaPp]\.?[Mm]\.?)?)?"
_ISO = rf"^\d{{4}}-\d{{2}}-\d{{2}}{_TIME}$"
# Any other text matches too, without groups, so that it turns into '--', which is no date.
_PARTS = rf"(?s)^(?:(\d{{1,2}})([/-])(\d{{1,2}})\2(\d{{4}}){_TIME}|.*)$"


def iso_date(c: str | Column) -> Column:
    t = strip(col_(c))
    return F.when(t.rlike(_ISO), F.substring(t, 1, 10).try_cast("date"))


def _turned(c: str | Column, order: str) -> Column:
    """The date whose parts stand in another order; turning the text round is faster than a date format."""
    return F.regexp_replace(strip(col_(c)), _PARTS, order).try_cast("date")


def day_first_date(c: str | Column) -> Column:
    """Expiry and manufacture: yyyy-MM-dd, else d/M/yyyy, else d-M-yyyy."""
    return F.coalesce(iso_date(c), _turned(c, "$4-$3-$1"))


def update_date(c: str | Column) -> Column:
    """Update time: yyyy-MM-dd, else month first M/d/yyyy, else d/M/yyyy."""
    slashes = F.when(col_(c).contains("/"), col_(c))
    return F.coalesce(iso_date(c), _turned(slashes, "$4-$1-$3"), _turned(slashes, "$4-$3-$1"))

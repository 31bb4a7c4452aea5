"""Built-in column expressions for the warehouse's recurring rules.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_CENT = Decimal("0.01")

_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Number of midnights crossed from ``start`` to ``end`` as bigint.

    23:59 to 00:01 on the next day counts 1; the value is negative when
    ``end`` lies before ``start``.
    """
    return F.datediff(_col(end), _col(start)).cast("bigint")


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Mean from an exact decimal sum and a count, as double; null for no rows."""
    return _col(total).cast("double") / F.nullif(_col(count), F.lit(0))


def more_than_a_cent_apart(a: Column | str, b: Column | str) -> Column:
    """True when two amounts differ by more than one cent; exactly a cent passes."""
    return F.abs(_col(a) - _col(b)) > F.lit(ONE_CENT)


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``.

    Java regular expressions let ``$`` match before a final line break, so a
    trailing ``$`` is tightened to ``\\z`` (end of input).
    """
    if pattern.endswith("$") and not pattern.endswith("\\$"):
        pattern = pattern[:-1] + "\\z"
    return _col(c).rlike(pattern)


def text_key(c: Column | str) -> Column:
    """Text with surrounding white space (line breaks included) removed, lower-cased.

    Used to compare emails, names and cities regardless of case and padding.
    """
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def compact_id(c: Column | str) -> Column:
    """Text as bytes that are equal exactly when the texts are; 17 instead of 36 for a UUID.

    For ids that are shuffled only to be counted or matched. A UUID's bytes
    begin with FF, which occurs in no UTF-8 text, so no other text equals them.
    """
    packed = F.unhex(F.concat(F.lit("ff"), F.replace(_col(c), F.lit("-"), F.lit(""))))
    return F.when(_col(c).rlike(_UUID), packed).otherwise(_col(c).cast("binary"))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")

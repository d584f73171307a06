"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: ColumnOrName, places: int) -> Column:
    """Round half away from zero to ``places`` decimals on the scaled value.

    ``round(x * 10^n) / 10^n`` rounds the binary value actually held, so
    1.005 (stored as 1.00499...) gives 1.0, as a decimal-unaware engine does;
    ``round(x, n)`` on the double would give 1.01.
    """
    if places == 0:
        return F.round(_col(c), 0)
    scale = float(10 ** places)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def round_half_even(c: ColumnOrName, places: int) -> Column:
    """Round half to even on the scaled value (banker's rounding)."""
    if places == 0:
        return F.bround(_col(c), 0)
    scale = float(10 ** places)
    return F.bround(_col(c) * F.lit(scale), 0) / F.lit(scale)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Division giving null for a zero or null denominator."""
    return F.try_divide(_col(numerator), _col(denominator))


def month_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (31 Jan -> 1 Feb is 1)."""
    s, e = _col(start), _col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("long")


def first_of_month(c: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def month_number(c: ColumnOrName) -> Column:
    """Months since year 0, so that successive months differ by one."""
    return F.year(_col(c)) * 12 + F.month(_col(c)) - 1


def first_of_utc_month(c: ColumnOrName) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(_col(c)) / F.lit(86_400)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def _fail_unparsable(text: Column, parsed: Column, what: str, context: Column | None) -> Column:
    """``parsed``, or a query failure naming the text when non-null text did not parse."""
    where = [F.lit(" in "), context.cast("string")] if context is not None else []
    message = F.concat(F.lit(f"unparsable {what} '"), text, F.lit("'"), *where)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_day_first(c: ColumnOrName, context: Column | None = None) -> Column:
    """Parse ``d/M/yyyy`` text (one- or two-digit day and month).

    A non-null text that is not such a date (``31/02/2023``) fails the query
    with a message naming the text and, when given, the ``context`` value.
    """
    text = _col(c)
    return _fail_unparsable(text, F.try_to_date(text, "d/M/yyyy"), "date", context)


def try_parse_day_first_strict(c: ColumnOrName) -> Column:
    """Parse strict ``dd/MM/yyyy`` text; anything else gives null."""
    return F.try_to_timestamp(_col(c), F.lit("dd/MM/yyyy")).cast("date")


def decimal_text(c: ColumnOrName, context: Column | None = None) -> Column:
    """Decimal text with a point or a comma as separator, as a double.

    No thousands separators: ``1.234,56`` fails the query with a message
    naming the text and, when given, the ``context`` value.
    """
    text = _col(c)
    return _fail_unparsable(text, F.translate(text, ",", ".").try_cast("double"), "value", context)


def postal_code(prefix: ColumnOrName, key: ColumnOrName) -> Column:
    """Postal code ``NNNNN-NNN`` from a five-digit prefix and ``key mod 1000``."""
    return F.format_string("%05d-%03d", _col(prefix).cast("int"),
                           F.pmod(_col(key), F.lit(1000)).cast("int"))


def extraction_stamp(ts: ColumnOrName) -> Column:
    """Snapshot time as text, ``yyyyMMdd_HHmmss``."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")


def unit_uniform(seed: int, key: ColumnOrName, salt: str) -> Column:
    """A uniform number in [0, 1) from a hash of seed, key and salt.

    It depends only on those three values, never on partitioning or row
    order, so a redrawn assignment is reproducible.
    """
    h = F.xxhash64(F.lit(int(seed)), _col(key), F.lit(salt))
    span = 1 << 53
    return F.pmod(h, F.lit(span)).cast("double") / F.lit(float(span))

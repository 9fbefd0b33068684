"""Column expressions shared by operators. All are built-in Spark functions, so they
stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical textual UUID after lower-casing: 8-4-4-4-12 hexadecimal digits.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# ISO-8601 instant as clients send it: date, 'T' or space, hours and minutes, perhaps
# seconds with up to six fraction digits, then 'Z', a numeric offset, or nothing (UTC).
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
)

# Amounts are kept exactly; the source database stores them as an unbounded numeric.
AMOUNT_TYPE = "decimal(18,6)"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (sessions run with the UTC time zone)."""
    return F.to_date(ts)


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_partition_name(month: Column | str) -> Column:
    """'events_YYYY_MM' for a month's first day."""
    return F.concat(F.lit("events_"), F.date_format(month, "yyyy_MM"))


def purchase_amount(properties: Column | str) -> Column:
    """properties.amount read exactly as a decimal.

    A JSON number or a string holding a decimal gives its value; JSON null, a missing
    key, or properties that are not an object give NULL. Any other value (text that is
    not a number, a boolean, an object) fails the query under ANSI mode, as the stored
    numeric type would refuse it.
    """
    props = properties if isinstance(properties, Column) else F.col(properties)
    raw = F.variant_get(F.parse_json(props), "$.amount", "string")
    return raw.cast(AMOUNT_TYPE)


def iso_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; NULL when the text is not a valid instant."""
    with_seconds = F.regexp_replace(text, r"^(.{10}[T ]\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00")
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(with_seconds))


def round_half_up_double(value: Column, scale: int) -> Column:
    """Round an exact decimal half up and return it as a double for reporting."""
    return F.round(value, scale).cast("double")


def percent(part: Column, whole: Column, scale: int) -> Column:
    """100 * part / whole of two counts, rounded half up once; NULL if whole is 0.

    Integer arithmetic: rounding x / y half up is (2x + y) div 2y."""
    unit = 10 ** scale
    numerator = part * (200 * unit) + whole
    denominator = F.nullif(whole, F.lit(0)) * 2
    return (numerator - numerator % denominator) / denominator / unit

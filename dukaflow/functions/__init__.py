"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same in batch and streaming plans.  None of
them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dukaflow.schemas import MICROS_PER_DAY, MONEY, SHOP_TIME_ZONE, WEIGHT

ColumnOrName = Column | str

# Invoice label: optional surrounding white space, an optional "INV" prefix in
# any letter case, then ASCII digits only.
INVOICE_LABEL_PATTERN = r"^\s*(?:[Ii][Nn][Vv])?([0-9]+)\s*$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(c: Column, n: int) -> Column:
    """Floor division of a long column by a positive constant, exact in long arithmetic."""
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def invoice_key(label: ColumnOrName) -> Column:
    """Invoice label to the integer invoice number; null when it is not a label.

    ``'INV00042'``, ``' inv00042 '`` and ``'00042'`` give 42; ``'N/A'``, ``''``
    and ``'INV-??'`` give null, as do digit strings beyond 64 bits.
    """
    digits = F.regexp_extract(_col(label).cast("string"), INVOICE_LABEL_PATTERN, 1)
    # No match gives '', and '' (like digits beyond 64 bits) does not cast.
    return digits.try_cast("long")


def invoice_label(number: ColumnOrName) -> Column:
    """Integer invoice number to its label: 'INV' plus at least five digits, never truncated."""
    return F.format_string("INV%05d", _col(number).cast("long"))


def decode_date(days: ColumnOrName) -> Column:
    """Days since 1970-01-01 to a date, with no time zone involved."""
    return F.date_from_unix_date(_col(days).cast("int"))


def encode_date(d: ColumnOrName) -> Column:
    """A date to its day count since 1970-01-01."""
    return F.unix_date(_col(d))


def time_in_range(micros: ColumnOrName) -> Column:
    """Microseconds since midnight when 0 <= value < one day, else null."""
    m = _col(micros).cast("long")
    return F.when((m >= 0) & (m < MICROS_PER_DAY), m)


def decode_time(micros: ColumnOrName) -> Column:
    """Microseconds since midnight to 'HH:mm:ss'; fractions truncated; null when out of range."""
    m = time_in_range(micros)
    hours = _int_div(m, MICROS_PER_HOUR)
    minutes = F.pmod(_int_div(m, MICROS_PER_MINUTE), F.lit(60))
    seconds = F.pmod(_int_div(m, MICROS_PER_SECOND), F.lit(60))
    return F.when(m.isNotNull(), F.format_string("%02d:%02d:%02d", hours, minutes, seconds))


def calendar_day(d: ColumnOrName) -> Column:
    return F.dayofmonth(_col(d))


def calendar_week(d: ColumnOrName) -> Column:
    """ISO-8601 week number; paired with the calendar year, not the ISO year."""
    return F.weekofyear(_col(d))


def calendar_month(d: ColumnOrName) -> Column:
    return F.month(_col(d))


def calendar_year(d: ColumnOrName) -> Column:
    return F.year(_col(d))


def exact_product(quantity: ColumnOrName, unit: ColumnOrName) -> Column:
    """Quantity times a unit price or weight at full width, which no pair of values exceeds."""
    return _col(quantity).cast("decimal(10,0)") * _col(unit)


def line_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Quantity times unit price, exact, as decimal(18,2); null when it does not fit."""
    return exact_product(quantity, price).try_cast(MONEY)


def line_weight(quantity: ColumnOrName, weight: ColumnOrName) -> Column:
    """Quantity times unit weight, exact, as decimal(18,3); null when it does not fit."""
    return exact_product(quantity, weight).try_cast(WEIGHT)


def local_wall_clock_micros(instant: ColumnOrName, zone: str = SHOP_TIME_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an instant, as microseconds since 1970-01-01 00:00 local.

    ``from_utc_timestamp`` shifts by the zone's offset at that instant; taking
    ``unix_micros`` of the result keeps the session time zone out of it.
    """
    return F.unix_micros(F.from_utc_timestamp(_col(instant), zone))


def local_date(instant: ColumnOrName, zone: str = SHOP_TIME_ZONE) -> Column:
    """Local calendar date of an instant in ``zone``."""
    m = local_wall_clock_micros(instant, zone)
    return F.date_from_unix_date(_int_div(m, MICROS_PER_DAY).cast("int"))


def local_time(instant: ColumnOrName, zone: str = SHOP_TIME_ZONE) -> Column:
    """Microseconds since local midnight of an instant in ``zone``."""
    return F.pmod(local_wall_clock_micros(instant, zone), F.lit(MICROS_PER_DAY))


def normalized_crm(crm: ColumnOrName) -> Column:
    """Customer id as typed by a person: surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(_col(crm), r"^\s+|\s+$", ""))


def is_json_object(text: ColumnOrName) -> Column:
    """True when the text is one JSON object and nothing else (no array, scalar, broken or further text)."""
    text = _col(text)

    def elements(after: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(after)))

    # A reader of the object alone would not notice text after it.  Text that closes an array itself gives the same
    # number whatever follows, so it fails one of the two.
    alone = (elements("]") == 1) & (elements(",0]") == 2)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & alone, F.lit(False))

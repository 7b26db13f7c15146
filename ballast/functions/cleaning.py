"""Column expressions for validating and cleaning values. None of them raises on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, octet_length, when

INFINITY = float("inf")


def is_finite(name: str) -> Column:
    """Return false for null, infinities and NaN (which Spark orders above infinity), else true."""
    return col(name).isNotNull() & (F.abs(name) < INFINITY)


def is_price(name: str) -> Column:
    """Return true for a finite positive number, otherwise false."""
    value = col(name)
    return value.isNotNull() & (value > 0) & (value < INFINITY)


def price_or_null(name: str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_price(name), col(name))


def nan_to_null(name: str) -> Column:
    """Replace NaN with null."""
    return when(~isnan(name), col(name))


def is_iso_date(name: str) -> Column:
    """Return true for a valid date string in yyyy-MM-dd format, otherwise false.

    The cast validates the digits and the calendar date, but also accepts forms such as `2024-1-5`
    and `2024-01-5T`. Checking three characters rejects those at a tenth of the cost of a regex.
    """
    text = col(name)
    return (
        text.try_cast("date").isNotNull()
        & (octet_length(text) == 10)
        & (text >= "0001")
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & text.substr(10, 1).between("0", "9")
    )


def is_plain_decimal(name: str) -> Column:
    """Return true for strings like `12` or `-3.50`: no exponent, plus sign, comma or whitespace."""
    return col(name).isNotNull() & col(name).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")


def whole_number(name: str) -> Column:
    """Parse an integer string of up to 15 digits as bigint. Anything else, even `7.0`, is null."""
    return when(col(name).rlike(r"\A-?[0-9]{1,15}\z"), col(name).try_cast("bigint"))


def money(name: str) -> Column:
    """Parse a plain decimal string as decimal(18,2), or return null if it is invalid.

    Halves are rounded away from zero.
    """
    is_valid = col(name).rlike(r"\A-?[0-9]{1,15}(\.[0-9]+)?\z")
    return when(is_valid, col(name).try_cast("decimal(18,2)"))


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows that match `condition`, or return 0 if none match."""
    return F.sum(when(condition, amount).otherwise(0))


def has_multiple_values(name: str) -> Column:
    """Check whether a group's values differ. Exact, unlike a variance, which can underflow."""
    return F.min(name) != F.max(name)

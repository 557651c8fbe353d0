"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_add,
    expr,
    lit,
    replace,
    right,
    sequence,
    split,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType

# A date header is this prefix followed by yyyy_MM_dd, as in _2020_01_22.
DATE_PREFIX = "_"
_HEADER_DATE_PATTERN = "(?!0000)[0-9]{4}_[0-9]{2}_[0-9]{2}"

_SECONDS_PER_DAY = 86_400
_MAX_DAYS = datetime.date.max.toordinal()


def parse_header_date(header: Column, prefix: str = DATE_PREFIX) -> Column:
    """Parse a date header, returning null for other field names and for invalid dates."""
    iso_date = replace(right(header, lit(10)), lit("_"), lit("-"))
    return when(
        header.rlike(rf"\A{re.escape(prefix)}{_HEADER_DATE_PATTERN}\z"),
        iso_date.try_cast("date"),
    )


def find_date_headers(
    names: Iterable[str], prefix: str = DATE_PREFIX
) -> dict[datetime.date, str]:
    """Return the valid date headers in ``names``, keyed by date in ascending order."""
    headers_by_date = {}
    for name in names:
        if re.fullmatch(re.escape(prefix) + _HEADER_DATE_PATTERN, name):
            try:
                headers_by_date[
                    datetime.date.fromisoformat(name[-10:].replace("_", "-"))
                ] = name
            except ValueError:
                continue
    return dict(sorted(headers_by_date.items()))


def date_array(dates: Sequence[datetime.date]) -> Column:
    """Build a constant date array from a single literal, which keeps the query plan small."""
    if not dates:
        return array().cast("array<date>")
    return split(lit(",".join(map(str, dates))), ",").cast("array<date>")


def future_date_array(last_date: Column, periods: int) -> Column:
    """Return an array of the ``periods`` days after ``last_date``."""
    return F.slice(sequence(last_date, date_add(last_date, periods)), 2, periods)


def bisect_right_sql(
    dates: str, date: str, max_size: int = _MAX_DAYS, field: str = ""
) -> str:
    """Return SQL that counts the elements <= ``date`` in an ascending array by binary search.

    The array must have at most ``max_size`` elements. For structs, ``field`` names the date field.
    """
    strides = ", ".join(
        str(2**bit) for bit in reversed(range(max(max_size, 1).bit_length()))
    )
    element = f"get({dates}, n + stride - 1)" + (f".{field}" if field else "")
    return f"aggregate(array({strides}), 0, (n, stride) -> if({element} <= {date}, n + stride, n))"


def to_epoch_days(time_col: Column, data_type: DataType) -> Column:
    """Convert to fractional days since 1970-01-01, treating timestamps without a zone as UTC."""
    if isinstance(data_type, DateType):
        return unix_date(time_col).cast("double")
    if isinstance(data_type, TimestampNTZType):
        elapsed = time_col - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return elapsed.cast("decimal(20, 6)").cast("double") / _SECONDS_PER_DAY
    return unix_micros(time_col) / 1e6 / _SECONDS_PER_DAY

"""Wide tables of daily counts, represented as one array per row.

Using an array instead of hundreds of columns keeps the query plan small, and lets rows be
filtered, joined and differenced before they are exploded into one row per day.
"""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    expr,
    inline,
    lit,
    size,
    transform,
)
from pyspark.sql.types import NumericType

from seriescast.functions.dates import DATE_PREFIX, date_array, find_date_headers
from seriescast.functions.numeric import parse_count

# Ingestion-time columns added by warehouse connectors, matched case-insensitively.
INGESTION_TIME_COLUMNS = ("_partitiontime", "_partitiondate")


@dataclass(frozen=True)
class WideCounts:
    """A DataFrame of ID columns and a ``counts`` array with one element per date in ``dates``."""

    rows: DataFrame
    dates: tuple[datetime.date, ...]

    @property
    def ids(self) -> list[str]:
        return [name for name in self.rows.columns if name != "counts"]

    def with_rows(self, df: DataFrame) -> WideCounts:
        return replace(self, rows=df)

    def select(self, *id_cols: str) -> WideCounts:
        return self.with_rows(self.rows.select(*id_cols, "counts"))

    def distinct(self) -> WideCounts:
        return self.with_rows(self.rows.distinct())

    def where(self, condition: Column | None) -> WideCounts:
        return self if condition is None else self.with_rows(self.rows.where(condition))

    def on(self, dates: Sequence[datetime.date]) -> WideCounts:
        """Restrict the counts to the given ``dates``."""
        requested_dates = set(dates)
        selected_dates = tuple(date for date in self.dates if date in requested_dates)
        if selected_dates == self.dates:
            return self
        slice_exprs, start = [], 1
        for is_selected, run in itertools.groupby(
            self.dates, requested_dates.__contains__
        ):
            length = len(list(run))
            if is_selected:
                slice_exprs.append(f"slice(counts, {start}, {length})")
            start += length
        counts = expr(f"concat({', '.join(slice_exprs or ['slice(counts, 1, 0)'])})")
        return WideCounts(self.rows.withColumn("counts", counts), selected_dates)

    def cells(self) -> DataFrame:
        """Unpivot to one row per ``date`` with ``counts`` and lagged ``previous``, keeping nulls."""
        previous = lag_counts("counts", lit(None))
        exploded = inline(arrays_zip(date_array(self.dates), "counts", previous))
        return self.rows.select(*self.ids, exploded.alias("date", "counts", "previous"))


def lag_counts(counts_col: str, fill_value: Column) -> Column:
    """Lag the ``counts_col`` array by one date, using ``fill_value`` as the first element."""
    return F.slice(array_prepend(counts_col, fill_value), 1, size(counts_col))


def from_date_columns(df: DataFrame, prefix: str = DATE_PREFIX) -> WideCounts:
    """Pack the date-named columns of ``df`` into an array and drop ingestion-time columns."""
    date_cols = find_date_headers(df.columns, prefix)
    column_types = {field.name: field.dataType for field in df.schema}
    count_types = [column_types.pop(name) for name in date_cols.values()]
    id_cols = [
        f"`{name}`"
        for name in column_types
        if name.lower() not in INGESTION_TIME_COLUMNS
    ]

    def build_array(template: str) -> Column:
        return expr(f"array({', '.join(map(template.format, date_cols.values()))})")

    # Convert inside the array to avoid code generation for each of the many date columns.
    if all(isinstance(data_type, NumericType) for data_type in count_types):
        counts = transform(build_array("`{}`"), lambda value: value.try_cast("bigint"))
    else:
        counts = transform(build_array("cast(`{}` AS string)"), parse_count)
    return WideCounts(df.select(*id_cols, counts.alias("counts")), tuple(date_cols))


def to_date_columns(table: WideCounts, prefix: str = DATE_PREFIX) -> DataFrame:
    """Expand ``counts`` into one typed column per date; the inverse of ``from_date_columns``."""
    date_exprs = [
        f"counts[{i}] AS `{prefix}{date:%Y_%m_%d}`"
        for i, date in enumerate(table.dates)
    ]
    return table.rows.selectExpr("* EXCEPT (counts)", *date_exprs)


def align_to_common_dates(tables: Mapping[str, WideCounts]) -> dict[str, WideCounts]:
    """Restrict each table to the dates present in all tables."""
    common_dates = set.intersection(*[set(table.dates) for table in tables.values()])
    return {name: table.on(sorted(common_dates)) for name, table in tables.items()}

"""Apply NumPy functions to packed series through Arrow UDFs."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Points = dict[str, np.ndarray]


def make_series_udf(
    kernel: Callable[[Points, dict], dict], result_schema: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that takes a points array and a settings struct.

    The UDF returns a struct matching the DDL string ``result_schema``. ``kernel`` receives each
    field of the points as a float array, with dates as days since the Unix epoch.
    """
    result_type = StructType.fromDDL(result_schema)
    arrow_type = to_arrow_type(result_type)

    def solve_series(series_batch: pa.Array, settings_batch: pa.Array) -> pa.Array:
        points = series_batch.flatten()
        columns = {
            field.name: _to_float_array(points.field(field.name))
            for field in points.type
        }
        offsets = series_batch.offsets.to_numpy() - series_batch.offsets[0].as_py()
        results = [
            kernel(
                {name: values[start:stop] for name, values in columns.items()}, settings
            )
            for start, stop, settings in zip(
                offsets, offsets[1:], settings_batch.to_pylist()
            )
        ]
        return pa.array(results, arrow_type)

    # The kernel is deterministic, but marking the UDF nondeterministic stops the optimizer from
    # duplicating the call into filters on its result, which would recompute every series.
    return arrow_udf(solve_series, result_type).asNondeterministic()


def scale_time_axis(
    days: np.ndarray, changepoints: Sequence[datetime.date]
) -> tuple[np.ndarray, np.ndarray]:
    """Rescale the days and changepoints so the first day is 0 and the last day is 1."""
    knots = np.array(changepoints, "datetime64[D]").astype(float)
    span = days[-1] - days[0]
    return (days - days[0]) / span, (knots - days[0]) / span


def _to_float_array(values: pa.Array) -> np.ndarray:
    if pa.types.is_date32(values.type):
        values = values.cast(pa.int32())
    return values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)

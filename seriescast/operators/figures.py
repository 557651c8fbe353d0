"""Render PNG charts on the executors, store them as base64 columns and export them as files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_from_unix_date,
    format_string,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from seriescast.functions.payloads import (
    safe_file_stem,
    from_base64,
    strip_line_breaks,
    to_base64,
)
from seriescast.functions.text import format_one_decimal
from seriescast.operators.kernels import Points, make_series_udf
from seriescast.operators.raster import BOTTOM, LEFT, RIGHT, TOP, render_chart
from seriescast.sources.files import read_binary_files, write_files
from seriescast.workspace import materialize, repartition_for_compute

_TICK_FRACTIONS = (0.0, 0.25, 0.5, 0.75, 1.0)
_Y_COLUMNS = ("dot", "line", "lower", "upper")


def plot_forecasts(chart_df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Render a ``forecast_fig`` image for each series in a forecast chart table.

    If the table has a ``significant`` column, dates where it is true get a vertical line.
    """
    marks = chart_df.select(
        *keys,
        "title",
        lit("date").alias("x_label"),
        "y_label",
        unix_date("date").alias("x"),
        col(target).alias("dot"),
        col("yhat").alias("line"),
        col("yhat_lower").alias("lower"),
        col("yhat_upper").alias("upper"),
        (col("significant") if "significant" in chart_df.columns else lit(False)).alias(
            "rule"
        ),
    )
    return _plot_series(
        marks, keys, "forecast_fig", lambda day: date_from_unix_date(day).cast("string")
    )


def plot_errors(chart_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Render a ``metrics_fig`` image for each series in an error chart table."""
    marks = chart_df.select(
        *keys,
        "title",
        lit("horizon (days)").alias("x_label"),
        lit("rmse").alias("y_label"),
        col("horizon").alias("x"),
        col("abs_error").alias("dot"),
        *[col("rolling_rmse").alias(name) for name in ("line", "lower", "upper")],
        lit(False).alias("rule"),
    )
    return _plot_series(
        marks, keys, "metrics_fig", lambda horizon: horizon.cast("string")
    )


def export_figures(
    figures_df: DataFrame, key: str, columns_by_kind: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Write each base64 column in ``columns_by_kind`` to ``<key>_<kind>.png``.

    Expects one row per ``key``. Returns each payload's ``status`` (``written``, ``missing`` or
    ``invalid``) with the file name, size and SHA-256 checksum read back from ``output_dir``.
    """
    decoded_df = materialize(decode_figures(figures_df, key, columns_by_kind))
    write_files(decoded_df, output_dir)
    actual_df = read_binary_files(figures_df.sparkSession, output_dir).select(
        "file_name",
        octet_length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )
    expected_df = decoded_df.select(
        key, "kind", "status", col("file_name").alias("wanted")
    )
    join_condition = (col("wanted") == col("file_name")) & (col("status") == "written")
    return expected_df.join(actual_df, join_condition, "left").drop("wanted")


def decode_figures(
    figures_df: DataFrame, key: str, columns_by_kind: Mapping[str, str]
) -> DataFrame:
    """Return one row per ``key`` and kind with ``status``, ``file_name`` and decoded ``content``."""
    payloads = [
        struct(lit(kind).alias("kind"), strip_line_breaks(col(column)).alias("payload"))
        for kind, column in columns_by_kind.items()
    ]
    status = (
        when(col("content").isNotNull(), "written")
        .when(col("payload") != "", "invalid")
        .otherwise("missing")
    )
    file_name = format_string(
        "%s_%s.png", safe_file_stem(col(key).cast("string")), "kind"
    )
    return (
        figures_df.select(key, inline(array(*payloads)))
        .withColumn("content", from_base64(col("payload")))
        .select(
            key, "kind", status.alias("status"), file_name.alias("file_name"), "content"
        )
    )


def _plot_series(
    marks: DataFrame,
    keys: Sequence[str],
    output_col: str,
    format_x_tick: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate each series' marks and axis ranges in one pass, then label and render its chart."""
    x_min, y_min = col("x_from"), col("y_from")
    x_span = greatest(col("x_to") - x_min, lit(1))
    y_span = when(col("y_to") > y_min, col("y_to") - y_min).otherwise(1.0)
    range_aggs = [
        F.min("x").alias("x_from"),
        F.max("x").alias("x_to"),
        F.min(least("dot", "lower", lit(0.0))).alias("y_from"),
        F.max(greatest("dot", "upper")).alias("y_to"),
    ]
    scale_cols = [x_min, x_span.alias("x_span"), y_min, y_span.alias("y_span")]
    tick_fractions = lit(list(_TICK_FRACTIONS))
    x_ticks = transform(
        tick_fractions,
        lambda frac: format_x_tick(F.round(x_min + frac * x_span).cast("int")),
    )
    y_ticks = transform(
        tick_fractions, lambda frac: format_one_decimal(y_min + frac * y_span)
    )
    text_cols = ["title", "x_label", "y_label"]
    labels = struct(
        *text_cols, *scale_cols, x_ticks.alias("x_ticks"), y_ticks.alias("y_ticks")
    )
    points = sort_array(collect_list(struct("x", *_Y_COLUMNS, "rule"))).alias("points")
    return (
        repartition_for_compute(
            marks.groupBy(*keys, *text_cols).agg(points, *range_aggs), *keys
        )
        .withColumn(
            "image", make_series_udf(_scale_and_render, "png binary")("points", labels)
        )
        .select(*keys, to_base64(col("image.png")).alias(output_col))
    )


def _scale_and_render(marks: Points, labels: dict) -> dict:
    def normalize(name: str, axis: str) -> np.ndarray:
        return (marks[name] - np.float64(labels[f"{axis}_from"])) / labels[
            f"{axis}_span"
        ]

    y_pixels = {
        name: BOTTOM - (BOTTOM - TOP) * normalize(name, "y") for name in _Y_COLUMNS
    }
    return render_chart(
        marks | y_pixels | {"x": LEFT + (RIGHT - LEFT) * normalize("x", "x")}, labels
    )

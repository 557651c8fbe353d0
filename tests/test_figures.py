import base64
import hashlib
import re
import struct
import zlib

import numpy as np

from seriescast.operators.figures import plot_forecasts
from seriescast.operators.raster import BOTTOM, HEIGHT, LEFT, RIGHT, TOP, WIDTH
from seriescast.plans.state_forecasts import draw_state_figures, export_state_figures
from tests.helpers import (
    physical_plan,
    run_sql,
    make_series_frame,
    to_spark,
    collect_sorted_tuples,
)

BASE64_PATTERN = re.compile(
    r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
)
PAPER = "ffffff"
BAND = "c6ddf0"
RULE = "d55e00"
INK = "222222"
LINE = "0072b2"


def decode_png(payload, height=HEIGHT):
    """Validate a base64 PNG's structure and checksums, and return its title and pixel colours."""
    data = base64.b64decode(payload, validate=True)
    chunks = {}
    assert data.startswith(b"\x89PNG\r\n\x1a\n")
    data = data[8:]
    while data:
        end = 8 + int.from_bytes(data[:4], "big")
        assert zlib.crc32(data[4:end]) == int.from_bytes(data[end : end + 4], "big")
        chunks[data[4:8]], data = data[8:end], data[end + 4 :]
    assert struct.unpack(">II", chunks[b"IHDR"][:8]) == (WIDTH, height)
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, WIDTH + 1
    )
    palette = np.array(chunks[b"PLTE"].hex(" ", 3).split())
    return chunks[b"iTXt"].split(b"\0")[-1].decode(), palette[scanlines[:, 1:]]


def expected_images(input_dir):
    """Map each (state, kind) to its latest decoded payload, or to "invalid" or "missing"."""
    images = {}
    sql = "SELECT * FROM state_figures WHERE state <> '' ORDER BY figure_id"
    for row in run_sql(input_dir, sql).to_pylist():
        for kind in ("forecast", "metrics"):
            payload = re.sub("[\r\n]", "", row[f"{kind}_fig"] or "")
            image = (
                base64.b64decode(payload)
                if BASE64_PATTERN.fullmatch(payload)
                else "invalid"
            )
            images[row["state"], kind] = image or "missing"
    return images


def test_values_are_plotted_at_expected_pixels(spark):
    chart_df = make_series_frame(
        "a",
        [100, np.nan, 10, np.nan],
        [0, 3, 6, 10],
        yhat=40.0,
        yhat_lower=30.0,
        yhat_upper=60.0,
    ).assign(title="Ñ" * 200, y_label="y", significant=[False, True, False, False])
    title, pixels = decode_png(
        plot_forecasts(to_spark(spark, chart_df), ["name"], "y").first()[1]
    )

    def colour_at(offset, value):
        return pixels[
            BOTTOM - (BOTTOM - TOP) * value // 100, LEFT + (RIGHT - LEFT) * offset // 10
        ]

    assert title == "Ñ" * 200
    assert [colour_at(0, 100), colour_at(6, 10), colour_at(3, 90)] == [INK, INK, RULE]
    assert [colour_at(8, value) for value in (20, 35, 40, 55, 70)] == [
        PAPER,
        BAND,
        LINE,
        BAND,
        PAPER,
    ]


def test_long_title_is_wrapped_without_truncation(spark):
    def count_foreground_pixels(title, height):
        chart_df = make_series_frame(
            "a", [1, 2], yhat=1.0, yhat_lower=0.0, yhat_upper=2.0, y_label="y"
        )
        figure = plot_forecasts(
            to_spark(spark, chart_df.assign(title=title)), ["name"], "y"
        ).first()
        return np.count_nonzero(decode_png(figure[1], height)[1] == INK)

    # Each "." is rendered as a 2x2 block of pixels.
    assert (
        count_foreground_pixels("." * 450, HEIGHT + 60)
        - count_foreground_pixels("", HEIGHT)
        == 4 * 450
    )


def test_renders_figures_for_every_state(spark, any_dir, awkward_dir):
    rows = draw_state_figures(spark, any_dir, changepoints=True).collect()
    assert len({row["state"] for row in rows}) == len(rows) > 3
    for row in rows:
        title, pixels = decode_png(row["forecast_fig"])
        assert title.startswith(f"{row['state']}\nForecast ") and (pixels == LINE).any()
        if any_dir == awkward_dir:
            assert row["metrics_fig"] is None
        else:
            assert decode_png(row["metrics_fig"])[0] == f"{row['state']} RMSE"


def test_exported_files_match_decoded_payloads(spark, any_dir, tmp_path):
    output_dir = tmp_path / "new" / "figures"
    expected = expected_images(any_dir)
    first_run, second_run = (
        collect_sorted_tuples(export_state_figures(spark, any_dir, str(output_dir)))
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == len(expected)
    file_names = []
    for state, kind, status, file_name, n_bytes, digest in first_run:
        image = expected[state, kind]
        if isinstance(image, str):
            assert (status, file_name, n_bytes, digest) == (image, None, None, None)
            continue
        assert (status, n_bytes) == ("written", len(image))
        assert digest == hashlib.sha256(image).hexdigest()
        assert (output_dir / file_name).read_bytes() == image
        assert (file_name == f"{state}_{kind}.png") == bool(
            re.fullmatch("[A-Za-z0-9]{1,9}", state)
        )
        file_names.append(file_name)
    assert sorted(file_names) == sorted(path.name for path in output_dir.iterdir())


def test_plot_data_is_partially_aggregated_before_shuffle(spark):
    y = np.arange(9.0)
    chart_df = make_series_frame(
        "a", y, yhat=y, yhat_lower=y - 1, yhat_upper=y + 1, title="A", y_label="y"
    )
    plan = physical_plan(plot_forecasts(to_spark(spark, chart_df), ["name"], "y"))
    assert "Window" not in plan and plan.rindex("Exchange") < plan.index(
        "partial_collect_list"
    )

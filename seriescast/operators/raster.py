"""Rasterize chart marks given in pixel coordinates and encode them as a PNG."""

from __future__ import annotations

import struct
import textwrap
import zlib

import numpy as np

from seriescast.operators.kernels import Points

WIDTH, HEIGHT = 900, 540
LEFT, RIGHT, TOP, BOTTOM = 110, 850, 70, 480

_TITLE_LETTERS, _LINE_HEIGHT = 100, 20
_PAPER, _GRID, _BAND, _RULE, _INK, _LINE = range(6)
_PALETTE = bytes.fromhex("ffffff e3e3e3 c6ddf0 d55e00 222222 0072b2")

# A 3x5 bitmap font. Each octal digit is one row of a glyph, from top to bottom.
_FONT = """
    0:75557 1:26227 2:71747 3:71317 4:55711 5:74717 6:74757 7:71122 8:75757 9:75717
    A:25755 B:65656 C:34443 D:65556 E:74647 F:74644 G:34553 H:55755 I:72227 J:11152 K:55655
    L:44447 M:57755 N:65555 O:25552 P:65644 Q:25573 R:65655 S:34216 T:72222 U:55557 V:55552
    W:55775 X:55255 Y:55222 Z:71247
    .:00002 ,:00024 -:00700 _:00007 %:51245 /:11244 (:12221 ):42224 ?:61202
"""
_GLYPHS = {" ": "00000"} | dict(entry.split(":") for entry in _FONT.split())


def render_chart(marks: Points, labels: dict) -> dict:
    """Render a chart with a band, vertical rules, dots and a line, returning its bytes under ``png``."""
    canvas = np.full((HEIGHT, WIDTH), _PAPER, np.uint8)
    _draw_axes(canvas, labels)
    x, line = marks["x"], marks["line"]
    has_line = ~np.isnan(line)
    has_dot = ~np.isnan(marks["dot"])
    if has_line.any():
        _fill_between(
            canvas,
            x[has_line],
            marks["upper"][has_line],
            marks["lower"][has_line],
            _BAND,
        )
        _fill_between(canvas, x[has_line], line[has_line], line[has_line], _LINE)
    canvas[TOP:BOTTOM, x[marks["rule"] == 1].astype(int)] = _RULE
    for dy, dx in ((0, 0), (0, 1), (1, 0), (1, 1)):
        canvas[marks["dot"][has_dot].astype(int) + dy, x[has_dot].astype(int) + dx] = (
            _INK
        )
    return {
        "png": _encode_png(_add_title(canvas, labels["title"].upper()), labels["title"])
    }


def _fill_between(
    canvas: np.ndarray, x: np.ndarray, upper: np.ndarray, lower: np.ndarray, colour: int
):
    """Fill each pixel column from the upper curve's highest point to the lower curve's lowest."""
    samples = np.union1d(x, np.arange(x[0], x[-1], 0.25))
    top = np.interp(samples, x, upper)
    bottom = np.interp(samples, x, lower)
    columns, starts = np.unique(samples.astype(int), return_index=True)
    top = np.minimum.reduceat(np.minimum(top, np.r_[top[1:], top[-1]]), starts)
    bottom = np.maximum.reduceat(
        np.maximum(bottom, np.r_[bottom[1:], bottom[-1]]), starts
    )
    first_row = np.fmin(np.ceil(top - 1), HEIGHT).clip(0).astype(int)
    last_row = np.fmax(np.floor(bottom + 1), -1).clip(None, HEIGHT - 1).astype(int)
    heights = np.maximum(last_row - first_row + 1, 0)
    rows = np.arange(heights.sum()) + np.repeat(
        first_row + heights - np.cumsum(heights), heights
    )
    canvas[rows, np.repeat(columns, heights)] = colour


def _draw_axes(canvas: np.ndarray, labels: dict) -> None:
    x_ticks = labels["x_ticks"]
    y_ticks = labels["y_ticks"]
    for x, text in zip(np.linspace(LEFT, RIGHT, len(x_ticks), dtype=int), x_ticks):
        canvas[TOP:BOTTOM, x] = _GRID
        _write(canvas, text, x, BOTTOM + 10, anchor=0.5)
    for y, text in zip(np.linspace(BOTTOM, TOP, len(y_ticks), dtype=int), y_ticks):
        canvas[y, LEFT:RIGHT] = _GRID
        _write(canvas, text, LEFT - 8, y - 5, anchor=1)
    _write(canvas, labels["x_label"], (LEFT + RIGHT) // 2, BOTTOM + 35, anchor=0.5)
    _write(canvas, labels["y_label"], LEFT - 8, TOP - 28, anchor=1)


def _add_title(canvas: np.ndarray, title: str) -> np.ndarray:
    """Draw the wrapped title above the chart. Each line beyond two increases the image height."""
    lines = [
        line
        for part in title.split("\n")
        for line in textwrap.wrap(part, _TITLE_LETTERS)
    ]
    canvas = np.pad(canvas, ((_LINE_HEIGHT * max(len(lines) - 2, 0), 0), (0, 0)))
    for line_index, line in enumerate(lines):
        _write(
            canvas,
            line,
            (LEFT + RIGHT) // 2,
            14 + _LINE_HEIGHT * line_index,
            anchor=0.5,
        )
    return canvas


def _write(canvas: np.ndarray, text: str, x: int, y: int, anchor: float) -> None:
    glyphs = [
        [int(row) for row in _GLYPHS.get(char, _GLYPHS["?"])] for char in text.upper()
    ]
    bits = (
        np.array(glyphs, int).reshape(-1, 5).T[:, :, None] >> np.arange(3, -1, -1)
    ) & 1
    rows, columns = np.nonzero(
        bits.reshape(5, 4 * len(glyphs)).repeat(2, 0).repeat(2, 1)
    )
    columns = columns + x - int(anchor * 8 * len(glyphs))
    visible = (columns >= 0) & (columns < WIDTH)
    canvas[y + rows[visible], columns[visible]] = _INK


def _encode_png(canvas: np.ndarray, title: str) -> bytes:
    """Encode an 8-bit palette PNG. Its metadata holds the exact title, as the font may lack glyphs."""
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", WIDTH, len(canvas), 8, 3, 0, 0, 0),
        b"PLTE" + _PALETTE,
        b"iTXtTitle\0\0\0\0\0" + title.encode(),
        b"IDAT" + zlib.compress(np.pad(canvas, ((0, 0), (1, 0))).tobytes()),
        b"IEND",
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )

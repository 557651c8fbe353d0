import base64
import datetime
import io
import json
import random
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from seriescast.plans.ingest import load_counts_long, scan_wide_json
from seriescast.plans.ingest_sql import LONG_COUNTS
from seriescast.sources.exports import (
    ExportSource,
    parse_export,
    read_lines,
    validate_lines,
)
from seriescast.sources.files import (
    read_binary_files,
    read_text_files,
    write_files,
    zip_files,
)
from seriescast.sources.warehouse import (
    CATALOG_FORMAT,
    Query,
    WarehouseSource,
    read_base64_option,
)
from seriescast.streaming.exports import join_export_streams
from tests.awkward_tables import MALFORMED_LINES
from tests.helpers import assert_same_rows, day, run_sql, collect_sorted_tuples

LEAP_DAY = datetime.date(2020, 2, 29)
NEXT_DAY = datetime.date(2020, 3, 1)
EXPECTED_CELLS = [
    ("01", LEAP_DAY, 12),
    ("01", NEXT_DAY, 5),
    ("02", LEAP_DAY, None),
    ("02", NEXT_DAY, None),
]


@pytest.fixture
def wide_table(spark):
    return spark.createDataFrame(
        [("01", 5, "12.7", "today"), ("02", None, "x", "today")],
        "code string, d_2020_03_01 int, d_2020_02_29 string, _PARTITIONDATE string",
    )


def cells(spark, source):
    return collect_sorted_tuples(source.load(spark)["n"].cells().drop("previous"))


@pytest.mark.parametrize(
    ("file_format", "options"),
    [("orc", {}), ("json", {}), ("csv", {"header": "true", "sep": ";"})],
)
def test_wide_tables_load_from_any_format(
    spark, wide_table, tmp_path, file_format, options
):
    path = str(tmp_path / "table")
    wide_table.write.format(file_format).options(**options).save(path)
    assert (
        cells(spark, WarehouseSource({"n": path}, file_format, options, prefix="d_"))
        == EXPECTED_CELLS
    )


def test_wide_tables_load_from_catalog(spark, wide_table):
    numeric_df = wide_table.withColumn(
        "d_2020_02_29", wide_table["d_2020_02_29"].try_cast("double")
    )
    numeric_df.createOrReplaceTempView("wide_counts")
    assert (
        cells(spark, WarehouseSource({"n": "wide_counts"}, CATALOG_FORMAT, prefix="d_"))
        == EXPECTED_CELLS
    )


def test_wide_tables_load_from_query(spark, wide_table):
    wide_table.createOrReplaceTempView("all_counts")
    query = Query("SELECT * FROM all_counts WHERE code = '01'")
    assert (
        cells(spark, WarehouseSource({"n": query}, CATALOG_FORMAT, prefix="d_"))
        == EXPECTED_CELLS[:2]
    )


def test_scientific_notation_is_invalid_at_any_magnitude(spark, tmp_path):
    numbers = ["1e3", "2.5E1", "1e7", '"1e3"', "-4E+0", "12345678.9", "7"]
    fields = ", ".join(
        f'"_2020_03_0{n}": {number}' for n, number in enumerate(numbers, 1)
    )
    (tmp_path / "export.json").write_text(f'{{"code": "01", {fields}}}')
    loaded = cells(spark, ExportSource({"n": str(tmp_path)}, ["code"]))
    assert [count for *_, count in loaded] == [*[None] * 5, 12345678, 7]
    lines = read_lines(spark, str(tmp_path)).selectExpr(
        "'n' AS measure", "1 AS line_id", "line"
    )
    assert validate_lines(lines, ["code"], []).select("n_usable", "n_bad").first() == (
        2,
        5,
    )
    joined_df = join_export_streams({"a": lines, "b": lines}, ["code"])
    assert collect_sorted_tuples(joined_df.select("a")) == [(12345678,), (7,)]


def test_exports_allow_crlf_line_endings_and_duplicate_field_names(spark, tmp_path):
    export_path = tmp_path / "export.json"
    export_path.write_bytes(
        b'{"d_2020_03_01": 5, "code": "01", "d_2020_02_29": "12.7", "d_2020_03_01": 6}\r\n'
        b'\r\n{"code": "02"}\r\n'
    )
    assert (
        cells(spark, ExportSource({"n": str(export_path)}, ["code"], prefix="d_"))
        == EXPECTED_CELLS
    )


def test_counts_are_ordered_by_date_regardless_of_field_order(spark):
    rng, lines, expected = random.Random(3), [], []
    for code in ["01", "01", "02", None]:
        present_days = set(rng.sample(range(1000), 900)) if code else set(range(1000))
        fields = [
            ("code", code),
            ("source", 9),
            *[(f"_{day(n):%Y_%m_%d}", n) for n in present_days],
        ]
        rng.shuffle(fields)
        lines.append((json.dumps(dict(fields)),))
        expected.append((code, [n if n in present_days else None for n in range(1000)]))
    counts, _ = parse_export(spark.createDataFrame(lines, "line string"), ["code"])
    assert counts.dates == tuple(map(day, range(1000)))
    assert collect_sorted_tuples(counts.rows) == sorted(expected, key=repr)


def test_dates_from_all_partitions_apply_to_every_record(spark):
    # Both the valid and the malformed lines are synthetic test data.
    duplicate_line = (
        '{"code": "01", "_2020_03_01": 5, "_2021_02_29": 1, "_0000_01_01": 1}'
    )
    missing_key_line = '{"_9999_12_31": null, "_1582_10_10": "7", "_0001_01_01": "x"}'
    malformed_line = '{"code": "02", "_2020_02_29": 1'
    raw_lines = [
        duplicate_line,
        missing_key_line,
        "{}",
        malformed_line,
        None,
        "",
        duplicate_line,
        malformed_line,
    ]
    lines = spark.createDataFrame(
        [(line,) for line in raw_lines], "line string"
    ).repartition(5)
    counts, malformed_df = parse_export(lines, ["code"])
    gregorian_gap_date = datetime.date(1582, 10, 10)
    assert counts.dates == (
        datetime.date.min,
        gregorian_gap_date,
        NEXT_DAY,
        datetime.date.max,
    )
    assert collect_sorted_tuples(counts.rows) == [
        *[("01", [None, None, 5, None])] * 2,
        (None, [None, 7, None, None]),
        (None, [None] * 4),
    ]
    assert collect_sorted_tuples(malformed_df) == [(malformed_line,)] * 2


@pytest.mark.parametrize("text", ["", "\n", '{"code": "01"}'])
def test_export_without_dates_has_no_cells(spark, tmp_path, text):
    (tmp_path / "export.json").write_text(text)
    assert cells(spark, ExportSource({"n": str(tmp_path)}, ["code"])) == []


def test_statically_empty_input_has_no_dates(spark):
    counts, malformed_df = parse_export(
        spark.sql("SELECT '{}' AS line WHERE false"), ["code"]
    )
    assert (counts.dates, counts.rows.count(), malformed_df.count()) == ((), 0, 0)


def test_wide_format_counts_match_long_format(spark, any_dir, tmp_path):
    pq.write_table(scan_wide_json(spark, any_dir).toArrow(), tmp_path / "wide.parquet")
    unpivot_sql = """
        SELECT * EXCLUDE (header, counts), strptime(header, '_%Y_%m_%d')::DATE AS date, counts
        FROM wide UNPIVOT (counts FOR header IN (COLUMNS('^_')))
    """
    expected = run_sql(
        any_dir, f"SELECT * FROM ({LONG_COUNTS}) WHERE counts IS NOT NULL"
    )
    assert_same_rows(run_sql(tmp_path, unpivot_sql), expected)


def test_malformed_lines_are_quarantined(spark, awkward_dir, tmp_path):
    load_counts_long(spark, awkward_dir, str(tmp_path))
    malformed_lines = [
        line for line in MALFORMED_LINES if line.strip() not in ("", "{}")
    ]
    expected = {
        (measure, line) for measure in ("cases", "deaths") for line in malformed_lines
    }
    assert (
        set(collect_sorted_tuples(spark.read.parquet(str(tmp_path / "quarantine"))))
        == expected
    )


def test_write_files_round_trips_and_is_idempotent(spark, tmp_path):
    rows = [("a b+c%20.txt", "one\r\ntwo"), ("plain", "é")]
    files = spark.createDataFrame(
        [*rows, ("absent", None)], "file_name string, content string"
    )
    output_dir = tmp_path / "new folder" / "100%"
    assert [write_files(files, str(output_dir)) for _ in range(2)] == [2, 2]
    assert sorted(path.name for path in output_dir.iterdir()) == [
        name for name, _ in rows
    ]
    assert collect_sorted_tuples(read_text_files(spark, str(output_dir))) == rows
    assert (
        dict(collect_sorted_tuples(read_binary_files(spark, str(output_dir))))["plain"]
        == "é".encode()
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files = spark.createDataFrame(
        [("../a", "text")], "file_name string, content string"
    )
    with pytest.raises(PythonException, match="points outside"):
        write_files(files, str(tmp_path / "inner"))
    assert not (tmp_path / "a").exists()


def test_archives_respect_file_limit_and_contain_each_file_once(spark):
    files = spark.range(25_000).selectExpr(
        "string(id) AS file_name", "string(-id) AS content"
    )
    entries = []
    for row in zip_files(files).collect():
        with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
            assert len(archive.namelist()) == row["n_files"] <= 10_000
            entries += [
                (int(name), int(archive.read(name))) for name in archive.namelist()
            ]
    assert sorted(entries) == [(n, -n) for n in range(25_000)]


def test_files_with_same_key_share_an_archive_regardless_of_partitioning(spark):
    files = spark.range(90).selectExpr(
        "id % 30 AS key", "string(id) AS file_name", "'' AS content"
    )
    archives = collect_sorted_tuples(zip_files(files, "key", per_archive=10))
    assert archives == collect_sorted_tuples(
        zip_files(files.repartition(7), "key", per_archive=10)
    )
    for _, content, n_files in archives:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            assert 3 * len({int(name) % 30 for name in archive.namelist()}) == n_files


def test_read_base64_option_encodes_exactly_one_file(spark, tmp_path):
    # The settings are synthetic test data.
    (tmp_path / "settings.json").write_text('{\n"project": "demo"\n}\n')
    option = read_base64_option(spark, str(tmp_path / "settings.json"))
    assert base64.b64decode(option) == b'{"project": "demo"}'
    (tmp_path / "other.json").write_text("{}")
    with pytest.raises(ValueError, match="exactly one file"):
        read_base64_option(spark, str(tmp_path))

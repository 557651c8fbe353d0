"""Small edge-case tables. All values, malformed lines and settings are synthetic test data."""

import base64
import datetime
import json
import math
import random

import pyarrow as pa

from tests.helpers import day, write_table

STATES = ["AL", "al", "AL ", "AK", "AM", "Ñ/%", "", None]
FIPS_CODES = ["00000", "01", "1", None]
ID_COLUMNS = ["state", "county_fips_code", "county_name", "state_fips_code"]
FIRST_COUNT_DATE = datetime.date(2020, 2, 1)

REGRESSOR_FIELDS = [
    ("temperature", pa.float64()),
    ("humidity", pa.float64()),
    ("vaccine_pct", pa.float64()),
    ("restrictions", pa.int32()),
]
DISTRICT_DAYS_SCHEMA = pa.schema(
    [
        ("district_id", pa.int64()),
        ("state", pa.string()),
        ("date", pa.date32()),
        ("deaths", pa.int64()),
        ("cases", pa.int64()),
        *REGRESSOR_FIELDS,
    ]
)
DISTRICT_PLANS_SCHEMA = pa.schema(
    [
        ("district_id", pa.int64()),
        ("scenario", pa.string()),
        ("date", pa.date32()),
        ("cases", pa.float64()),
        *REGRESSOR_FIELDS,
    ]
)

EDGE_CASE_TEXTS = (
    "|n/a|4,000|12.7|-3.9| 57 |\t5|5\n|+8|007|1e3|12.|.5|٣|1.23456789E7".split("|")
)
EDGE_CASE_NUMBERS = [
    12.7,
    -0.4,
    0.0005,
    12345678.9,
    2147483647.9,
    2**31 - 1,
    2**31,
    -(2**31),
    10**30,
]
EDGE_CASE_CELLS = [None, True, [1], {"a": 1}, *EDGE_CASE_TEXTS, *EDGE_CASE_NUMBERS]
MALFORMED_LINES = [
    *["", " \t ", "17", "null", '"text"', "export stopped", "{}"],
    '{"state": "AL", "_2020_02_01": "1"',
    '[{"state": "AL", "county_fips_code": "01", "_2020_02_01": 1}]',
    '{"state": "AL", "county_fips_code": "01", "_2020_02_01": 1} and more',
    '{"state": "AL", "county_fips_code": "01"},{"end": "1"}]',
    '{"state": "AL", "county_fips_code": "01"}{"state": "AK"}',
    "{'state': 'AL', 'county_fips_code': '01'}",
]


def write_all_tables(folder):
    rng = random.Random(7)
    for wide_table, lines_table, offsets in [
        ("cases_wide", "case_lines", [n for n in range(75) if n != 40]),
        ("deaths_wide", "death_lines", [n for n in range(2, 80) if n != 9]),
    ]:
        headers = [
            f"_{FIRST_COUNT_DATE + datetime.timedelta(n):%Y_%m_%d}" for n in offsets
        ]
        _write_wide(folder, wide_table, _make_county_rows(rng, headers), headers, rng)
        _write_lines(folder, lines_table, _make_county_rows(rng, headers), headers, rng)
    _write_reports(folder, rng)
    _write_districts(folder, rng)
    _write_files(folder, rng)
    _write_orders(folder, rng)


def _maybe_replace(rng, value, probability=0.1, replacements=(None,)):
    return rng.choice(replacements) if rng.random() < probability else value


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * 3
    rng.shuffle(rows)
    return rows


def _make_county_rows(rng, headers):
    rows = []
    for state in STATES:
        for code in FIPS_CODES:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3, 4])):
                name = _maybe_replace(rng, f'"{code}" Côte', 0.2, [None, "Other"])
                counts = {
                    h: _maybe_replace(rng, n + rng.randint(-2, 2))
                    for n, h in enumerate(headers)
                }
                rows.append(
                    dict(
                        zip(ID_COLUMNS, [state, code, name, _maybe_replace(rng, "01")])
                    )
                    | counts
                )
    return _with_duplicates(rng, rows)


def _write_wide(folder, name, rows, headers, rng):
    fields = [(header, pa.int64()) for header in headers] + [
        (key, pa.string()) for key in ID_COLUMNS
    ]
    fields += [("_partitiontime", pa.timestamp("us")), ("_partitiondate", pa.date32())]
    rng.shuffle(fields)
    write_table(folder, name, rows, pa.schema(fields))


def _write_lines(folder, name, rows, headers, rng):
    lines = []
    for row in rows:
        fields = row | {
            header: _maybe_replace(rng, str(row[header]), 0.3, EDGE_CASE_CELLS)
            for header in headers
        }
        unexpected_keys = [
            "_2021_02_29",
            "_PARTITIONDATE",
            "source",
            "_2020_2_1",
            "STATE",
            f"_{name}",
        ]
        fields |= {rng.choice(unexpected_keys): "3"}
        sampled_fields = [field for field in fields.items() if rng.random() > 0.03]
        rng.shuffle(sampled_fields)
        lines.append(
            rng.choice(["", " "]) + json.dumps(dict(sampled_fields), ensure_ascii=False)
        )
    lines = _with_duplicates(rng, lines + MALFORMED_LINES)
    write_table(
        folder, name, [{"line_id": 3 * n, "line": line} for n, line in enumerate(lines)]
    )


def _write_reports(folder, rng):
    # The second timestamp falls in a daylight saving gap in America/Los_Angeles.
    timestamps = [
        "1969-12-31 18:00",
        "2022-03-13 02:30:00.25",
        "2022-03-14 00:00",
        "2022-05-01 23:59",
    ]
    rows = [
        {
            "report_id": report_id,
            "state": rng.choice(STATES),
            "county_fips_code": rng.choice(FIPS_CODES),
            "date": _maybe_replace(
                rng, FIRST_COUNT_DATE + datetime.timedelta(rng.randrange(50, 170, 2))
            ),
            "cases": _maybe_replace(rng, rng.randint(0, 900)),
            "deaths": _maybe_replace(rng, rng.randint(0, 30)),
            "received_at": datetime.datetime.fromisoformat(rng.choice(timestamps)),
        }
        for report_id in rng.sample(range(-50, 10**4), 1500)
    ]
    write_table(folder, "county_reports", _with_duplicates(rng, rows))


def _write_districts(folder, rng):
    def make_regressors(missing_rate):
        invalid_values = [None, math.nan, math.inf, -math.inf]
        return {
            "temperature": _maybe_replace(
                rng, rng.gauss(10, 5), missing_rate, invalid_values
            ),
            "humidity": _maybe_replace(rng, 50.0, missing_rate),
            "vaccine_pct": _maybe_replace(rng, rng.uniform(0, 80), missing_rate),
            "restrictions": _maybe_replace(rng, rng.randint(0, 1), missing_rate),
        }

    def noisy_count(n):
        return rng.randint(-2, 20) + n // 50 + 3 * (n % 7)

    series_specs = [
        (range(1), noisy_count, 0),
        (range(2), noisy_count, 0),
        (range(0, 9, 3), noisy_count, 0),
        (range(20), noisy_count, 0.1),
        (range(720), noisy_count, 0),
        (range(721), noisy_count, 0),
        (range(811), noisy_count, 0),
        (range(1000), noisy_count, 0.03),
        ([*range(600), *range(900, 1100)], noisy_count, 0.03),
        ([0, *range(700, 760)], noisy_count, 0),
        ([n for n in range(900) if n % 7 < 5 or n > 800], noisy_count, 0.03),
        (range(300, 1100), lambda n: 7, 0.03),
        (range(200), lambda n: 0, 0),
        (range(200), lambda n: -5 - n % 3, 0),
        (range(1050, 1100), lambda n: None, 0),
        (range(1060, 1100), noisy_count, 0),
    ]
    days, plans = [], []
    for index, (offsets, deaths_fn, missing_rate) in enumerate(series_specs):
        key = {"district_id": 2**60 + index}
        for n in offsets:
            measures = {
                "deaths": _maybe_replace(rng, deaths_fn(n), missing_rate),
                "cases": _maybe_replace(rng, rng.randint(0, 400), missing_rate),
            }
            state = STATES[index % 3] if index != 6 else None
            days.append(
                key
                | {"state": state, "date": day(n)}
                | measures
                | make_regressors(missing_rate)
            )
        for scenario in rng.sample(["low", "base", "high", "Base"], rng.randint(0, 4)):
            gap_rate = rng.choice([0, 0, 0.03])
            for n in range(offsets[-1] - 5, offsets[-1] + 95):
                cases = _maybe_replace(
                    rng, rng.uniform(0, 400), gap_rate, [None, math.nan]
                )
                plan = {"scenario": scenario, "date": day(n), "cases": cases}
                plans += [key | plan | make_regressors(missing_rate)] * (
                    rng.random() >= gap_rate
                )
    write_table(
        folder, "district_days", _with_duplicates(rng, days), DISTRICT_DAYS_SCHEMA
    )
    write_table(
        folder, "district_plans", _with_duplicates(rng, plans), DISTRICT_PLANS_SCHEMA
    )


def _write_files(folder, rng):
    bodies = [
        None,
        "",
        "\r\n",
        ' {\r\n\t"a": 1\r}\n ',
        "é\u00a0\u2028😀" * 40,
        "same",
        "same",
    ]
    bodies += ["\ufeffmarked", "zero\0byte"]
    rows = [{"file_id": n - 3, "body": body} for n, body in enumerate(bodies)]
    write_table(folder, "connector_files", rows)

    def make_payload():
        encoded = base64.encodebytes(rng.randbytes(rng.randint(1, 200))).decode()
        malformed = [
            None,
            "",
            "\r\n",
            "QUJ",
            "A===",
            "====",
            "QQ==QQ==",
            "a b ",
            "éééé",
            "QUJD-_==",
        ]
        return _maybe_replace(
            rng, encoded.replace("\n", rng.choice(["", "\r\n"])), 0.45, malformed
        )

    states = [*STATES, "../AK", "AK/north", "AK%2Fnorth", "_AK", ".", ":*", "Z" * 300]
    rows = [
        {
            "figure_id": n,
            "state": state,
            "forecast_fig": make_payload(),
            "metrics_fig": make_payload(),
        }
        for n, state in enumerate(states * 3)
    ]
    write_table(folder, "state_figures", rows)


def _write_orders(folder, rng):
    def random_timestamp():
        return _maybe_replace(
            rng, datetime.datetime(2020, 1, 1) + datetime.timedelta(rng.uniform(0, 60))
        )

    tables = {
        "region": [{"r_regionkey": n, "r_name": f"R{n}"} for n in range(4)],
        "nation": [
            {"n_nationkey": n, "n_regionkey": n % 3 if n else 9} for n in range(6)
        ],
        "customer": [
            {"c_custkey": n, "c_nationkey": _maybe_replace(rng, n % 7)}
            for n in range(30)
        ],
        "orders": [
            {
                "o_orderkey": n,
                "o_custkey": _maybe_replace(rng, n % 35),
                "o_orderdate": random_timestamp(),
            }
            for n in range(200)
        ],
        "lineitem": [
            {
                "l_suppkey": _maybe_replace(rng, n % 4),
                "l_shipdate": random_timestamp(),
                "l_quantity": _maybe_replace(
                    rng, rng.uniform(1, 50), 0.2, [None, math.nan, math.inf]
                ),
            }
            for n in range(300)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)

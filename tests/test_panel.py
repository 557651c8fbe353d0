import collections
import itertools
import random
import re

import pytest
from pyspark.sql.functions import array, col, lit

from seriescast.operators import panel
from seriescast.operators.keys import below, count_keys
from seriescast.operators.series import explode_points
from seriescast.operators.wide import WideCounts
from seriescast.plans.tables import COUNTY_KEYS, STATE, get_warehouse_source
from tests.helpers import day, final_plan, physical_plan, collect_sorted_tuples

ENTITY_KEYS = ["group", "code"]
WIDE_SCAN_PATTERN = re.compile("FileScan.*_2020.*")


def make_wide_counts(spark, rows, offsets):
    df = spark.createDataFrame(rows, "group string, code int, counts array<bigint>")
    return WideCounts(df, tuple(map(day, offsets)))


def brute_force_panel(tables, n_dates):
    """Yield the expected panel: cross join each entity's rows, sort, and diff consecutive rows."""
    for entity in {row[:2] for rows in tables for row in rows}:
        entity_counts = [
            [row[2] for row in rows if row[:2] == entity] for rows in tables
        ]
        joined = [
            (n, *[counts[n] for counts in combination])
            for combination in itertools.product(*entity_counts)
            for n in range(n_dates)
        ]
        joined.sort(key=lambda row: [(value is not None, value) for value in row])
        for previous, (n, *counts) in zip(
            [[None] * (len(tables) + 1), *joined], joined
        ):
            increments = [
                0 if None in (a, b) else a - b for a, b in zip(counts, previous[1:])
            ]
            yield (*entity, day(n), *counts, *increments)


def test_increments_handle_first_day_decreases_nulls_and_date_gaps(spark):
    table = make_wide_counts(
        spark, [("a", 1, [5, 8, 7, None, 12, 15, 21])], [0, 1, 2, 3, 4, 5, 9]
    )
    daily = panel.daily_panel({"n": table}, ENTITY_KEYS).orderBy("date").collect()
    assert [row["daily_n"] for row in daily] == [0, 3, -1, 0, 0, 3, 6]


@pytest.mark.parametrize("n_measures", [1, 3])
def test_panel_operators_match_brute_force(spark, n_measures):
    rng, n_dates = random.Random(n_measures), 40
    tables = [
        [
            (
                f"g{code % 3}",
                code,
                [rng.choice([None, n, n + 1, n + 3]) for n in range(n_dates)],
            )
            for code in range(25)
            for _ in range(rng.choice([0, 1, 1, 1, 2, 4]))
        ]
        for _ in range(n_measures)
    ]
    measures = {
        f"m{n}": make_wide_counts(spark, rows, range(n_dates))
        for n, rows in enumerate(tables)
    }
    expected = sorted(brute_force_panel(tables, n_dates), key=repr)
    assert collect_sorted_tuples(panel.daily_panel(measures, ENTITY_KEYS)) == expected

    increments = collections.defaultdict(list)
    for group, _, date, *values in expected:
        increments[group, date].append(values[n_measures:])
    totals = [(*key, *map(sum, zip(*rows))) for key, rows in increments.items()]
    assert collect_sorted_tuples(
        panel.compute_daily_totals(measures, ENTITY_KEYS, ["group"])
    ) == sorted(totals, key=repr)
    per_entity = collect_sorted_tuples(
        panel.compute_daily_totals(measures, ENTITY_KEYS, ENTITY_KEYS)
    )
    assert (
        collect_sorted_tuples(
            explode_points(panel.build_daily_series(measures, ENTITY_KEYS))
        )
        == per_entity
    )


def test_totals_avoid_join_explosion_on_heavily_duplicated_key(spark):
    counts = array(*[col("id") + offset for offset in (10, 15, 17)]).alias("counts")
    df = spark.range(100_000).select(
        lit("a").alias("group"), lit(1).alias("code"), counts
    )
    table = WideCounts(df, (day(0), day(1), day(2)))
    totals = panel.compute_daily_totals(
        {"x": table, "y": table}, ENTITY_KEYS, ["group"]
    )
    assert collect_sorted_tuples(totals) == [
        ("a", day(n), increment, increment)
        for n, increment in enumerate([99_999, 5, 2])
    ]


def test_tables_with_disjoint_dates_return_no_rows(spark):
    tables = {
        "x": make_wide_counts(spark, [("a", 1, [1])], [0]),
        "y": make_wide_counts(spark, [("a", 1, [1])], [1]),
    }
    assert panel.join_measures(tables, ENTITY_KEYS).count() == 0
    assert panel.compute_daily_totals(tables, ENTITY_KEYS, ["group"]).count() == 0


def test_totals_scan_each_wide_table_once_with_predicate_pushdown(spark, awkward_dir):
    tables = get_warehouse_source(awkward_dir).load(spark, below("state", "AM"))
    plan = final_plan(panel.compute_daily_totals(tables, COUNTY_KEYS, STATE))
    wide_scans = WIDE_SCAN_PATTERN.findall(plan)
    assert len(wide_scans) == 2
    assert all("LessThan(state,AM)" in scan for scan in wide_scans)
    assert "Window" not in plan
    # Counts are partially aggregated between each scan and its first shuffle.
    assert all(
        "partial_sum" in fragment.split("Exchange")[-1]
        for fragment in WIDE_SCAN_PATTERN.split(plan)[:2]
    )


def test_panel_shuffles_each_table_once_before_join(spark, awkward_dir):
    plan = final_plan(
        panel.daily_panel(get_warehouse_source(awkward_dir).load(spark), COUNTY_KEYS)
    )
    assert len(WIDE_SCAN_PATTERN.findall(plan)) == 2
    assert "RoundRobin" not in plan and plan.count("- Exchange hashpartitioning") == 3


def test_unique_entities_are_packed_after_one_shuffle(spark, awkward_dir):
    plan = final_plan(
        panel.build_daily_series(
            get_warehouse_source(awkward_dir).load(spark), COUNTY_KEYS
        )
    )
    *fragments_above_scans, _ = WIDE_SCAN_PATTERN.split(plan)
    assert [fragment.count("- Exchange") for fragment in fragments_above_scans] == [
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("bound", "kept"), [("AM", 2), ("A'M", 0), ("Z", 4), ("", 5), (None, 5)]
)
def test_upper_bound_is_exclusive_and_optional(spark, bound, kept):
    states = spark.createDataFrame(
        [(name,) for name in ["AK", "AL", "AM", "AR", "ak"]], ["state"]
    )
    assert states.where(below("state", bound)).count() == kept


def test_null_counts_as_one_distinct_key(spark):
    states = spark.createDataFrame([("AL",), ("AL",), ("AK",), (None,)], ["state"])
    assert collect_sorted_tuples(count_keys(states, {"n_states": ["state"]})) == [
        (4, 3)
    ]


def test_updated_totals_are_aggregated_before_explode(spark):
    rng = random.Random(3)
    offsets = [*range(40), 45, 120]

    def random_counts(size):
        return [rng.choice([None, 0, 7, 30, 2**54 + 1]) for _ in range(size)]

    rows = {
        name: [("gh"[n % 2], n, random_counts(len(offsets))) for n in range(6)]
        for name in "xy"
    }
    updates = [
        ("gh"[n % 2], n, day(offset), *random_counts(2))
        for n in range(3, 9)
        for offset in rng.sample([-20_000, -1, 0, 17, 39, 41, 45, 121, 900], 6)
    ]
    cells = {
        (group, code, day(offset)): pair
        for (group, code, x), (_, _, y) in zip(*rows.values())
        for offset, *pair in zip(offsets, x, y)
    } | {update[:3]: update[3:] for update in updates}
    expected = collections.defaultdict(lambda: [0, 0])
    previous_by_code = {}
    for (group, code, date), pair in sorted(cells.items()):
        for i, (current, previous) in enumerate(
            zip(pair, previous_by_code.get(code, pair))
        ):
            expected[group, date][i] += (
                0 if None in (current, previous) else current - previous
            )
        previous_by_code[code] = pair
    tables = {
        name: make_wide_counts(spark, measure_rows, offsets)
        for name, measure_rows in rows.items()
    }
    updates = spark.createDataFrame(
        updates, "group string, code int, date date, x long, y long"
    )
    totals = panel.compute_updated_totals(tables, updates, ENTITY_KEYS, ["group"])
    assert collect_sorted_tuples(totals) == sorted(
        [(*key, *sums) for key, sums in expected.items()], key=repr
    )
    plan = physical_plan(totals)
    assert plan.index("Generate") < plan.index("Exchange")

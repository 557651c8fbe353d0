"""Tests for the physical plan properties that determine whether a job scales."""

import math
import re

import pytest
from pyspark.sql.functions import col, date_add, lit, udf, when

from seriescast.operators.models import fit
from seriescast.operators.regressors import join_scenario_plans
from seriescast.operators.series import deduplicate_days, pack_series
from seriescast.plans import (
    district_backtests,
    district_forecasts,
    district_inputs,
    ingest,
)
from seriescast.plans.county_panel import build_panel_from_files
from seriescast.plans.report_feed import approx_reporting_counties
from seriescast.plans.tables import (
    COUNTY_KEYS,
    DEATHS_FROM_CASES_ROLES,
    load_district_histories,
    load_export_lines,
    table,
)
from seriescast.sources.exports import parse_counts
from seriescast.workspace import SHUFFLE_PARTITIONS_KEY, get_parallelism
from tests.helpers import (
    day,
    final_plan,
    physical_plan,
    measure_rows_read_and_shuffled,
    collect_sorted_tuples,
)

# Captures a Generate node's pass-through columns and its generated columns.
GENERATE_NODE_PATTERN = re.compile(
    r"Generate .*?(?:, \[([^][]*)\])?, (?:true|false), \[(.*)\]$", re.MULTILINE
)
DAY_BY_DAY_JOBS = [
    district_inputs.future_calendar,
    district_inputs.scale_series,
    district_inputs.standardize_regressors,
    district_inputs.missing_future_regressors,
    district_forecasts.forecast_series,
    district_forecasts.forecast_chained,
    district_forecasts.forecast_regressors,
    district_forecasts.prediction_intervals,
    district_forecasts.flag_unusual_days,
    district_forecasts.neural_forecast,
    district_backtests.backtest_splits,
    district_backtests.baseline_error_curve,
    district_backtests.backtest_chained,
    district_backtests.error_chart_data,
    district_backtests.rmse_by_horizon,
    ingest.header_calendar,
    ingest.unpivot_date_columns,
]


@pytest.fixture
def cluster_partitions(spark):
    """Set the shuffle partition count equal to the parallelism, as it is on a cluster."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_parallelism(spark))
    yield
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


@pytest.mark.parametrize("job", DAY_BY_DAY_JOBS)
def test_no_cross_join_or_arrays_copied_into_exploded_rows(spark, awkward_dir, job):
    plan = physical_plan(job(spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    generate_nodes = GENERATE_NODE_PATTERN.findall(plan)
    assert generate_nodes
    for passthrough_cols, generated_cols in generate_nodes:
        if "cutoff#" not in generated_cols:
            assert not re.search(
                r"\b(points|test|counts|fields|curve|squares)#", passthrough_cols
            )


def test_all_models_of_a_series_are_fitted_in_one_udf_pass(spark, awkward_dir):
    plan = physical_plan(
        district_forecasts.forecast_with_extra_regressors(spark, awkward_dir)
    )
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
    assert "Join" not in plan


def test_forecast_prunes_columns_and_shuffles_twice(spark, awkward_dir):
    plan = physical_plan(district_forecasts.forecast_chained(spark, awkward_dir))
    assert (
        "ReadSchema: struct<district_id:bigint,date:date,deaths:bigint,cases:bigint>"
        in plan
    )
    assert plan.count("Exchange") == 2


def test_standardize_regressors_shuffles_once(spark, awkward_dir, cluster_partitions):
    plan = final_plan(district_inputs.standardize_regressors(spark, awkward_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == 1


def test_pack_series_deduplicates_before_single_shuffle(spark, cluster_partitions):
    date = date_add(lit(day(0)), (col("id") % 200).cast("int")).alias("date")
    name = when(col("id") >= 0, "hot").alias("name")
    duplicates_df = spark.range(20_000, numPartitions=4).select(name, date)
    packed = pack_series(duplicates_df, ["name"], in_blocks=False)
    _, rows_shuffled = measure_rows_read_and_shuffled(spark, packed.collect)
    assert rows_shuffled == 4
    assert collect_sorted_tuples(packed.select("points.date")) == [
        (list(map(day, range(200))),)
    ]


def test_pack_series_edge_cases_match_with_and_without_blocks(
    spark, cluster_partitions
):
    rows = [
        *[("copied", day(100), 1.0), ("copied", day(0), 2.0)] * 3,
        *[("conflicting", day(0), y) for y in (2.0, None, 1.0, math.nan, math.inf)],
        *[(None, day(70), 3.0), (None, day(1), None), ("undated", None, 4.0)],
    ]
    df = spark.createDataFrame(rows, "name string, date date, y double")
    deduplicated_df = deduplicate_days(df, ["name"], ["y"])
    for in_blocks in (True, False):
        assert collect_sorted_tuples(
            pack_series(deduplicated_df, ["name"], in_blocks)
        ) == [
            ("conflicting", [(day(0), None), (day(0), 1.0), (day(0), 2.0)]),
            ("copied", [(day(0), 2.0), (day(100), 1.0)]),
            (None, [(day(1), None), (day(70), 3.0)]),
        ]
        assert (
            collect_sorted_tuples(
                pack_series(deduplicated_df.limit(0), ["name"], in_blocks)
            )
            == []
        )


def test_each_line_is_read_and_parsed_once(spark, awkward_dir):
    read_count = spark.sparkContext.accumulator(0)
    lines = table(spark, awkward_dir, "case_lines")
    counting_udf = udf(
        lambda line: read_count.add(1) or line, "string"
    ).asNondeterministic()
    parsed_df = parse_counts(
        lines.select(counting_udf("line").alias("line")), COUNTY_KEYS
    ).rows
    assert "from_json(ArrayType" not in final_plan(
        parsed_df.where("state < 'AM'").dropna()
    )
    assert read_count.value == lines.count()


def test_long_table_needs_no_extra_scan_or_shuffle_for_dates(spark, awkward_dir):
    n_lines = sum(
        lines.count() for lines in load_export_lines(spark, awkward_dir).values()
    )
    metrics = measure_rows_read_and_shuffled(
        spark, lambda: ingest.load_counts_long(spark, awkward_dir)
    )
    # One scan each of the archive, the files, the stored malformed lines and the stored fields.
    assert metrics == (4 * n_lines, 0)


def test_panel_reads_stored_records_once(spark, awkward_dir):
    n_lines = sum(
        lines.count() for lines in load_export_lines(spark, awkward_dir).values()
    )
    rows_read, _ = measure_rows_read_and_shuffled(
        spark, lambda: build_panel_from_files(spark, awkward_dir).collect()
    )
    # One scan each of the archive, the files and the stored fields.
    assert rows_read == 3 * n_lines


def test_packed_scenario_plans_are_never_broadcast(spark, awkward_dir):
    models = fit(
        load_district_histories(spark, awkward_dir, DEATHS_FROM_CASES_ROLES),
        DEATHS_FROM_CASES_ROLES,
    )
    scenario_plans = table(spark, awkward_dir, "district_plans")
    joined_df = join_scenario_plans(
        models.drop("points"), scenario_plans, DEATHS_FROM_CASES_ROLES
    )
    assert "Broadcast" not in final_plan(joined_df)


def test_only_days_with_missing_regressors_are_exploded(spark, awkward_dir):
    plan = physical_plan(district_inputs.missing_future_regressors(spark, awkward_dir))
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Join")


def test_overall_distinct_counts_reuse_weekly_sketches(spark, awkward_dir):
    distinct_counts = approx_reporting_counties(spark, awkward_dir)
    distinct_counts.collect()
    assert (
        physical_plan(distinct_counts).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )

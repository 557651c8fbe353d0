from pyspark.sql.functions import col, lit

from seriescast.llm.frames import (
    first_row_per_group,
    null_safe_join,
    window_prefix_sum,
    with_prefix_sum,
)
from tests.helpers import physical_plan, collect_sorted_tuples


def test_prefix_sum_matches_window_function(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(least(id % 9, 2), 0) AS g", "id % 7 AS n"
    )
    expected = df.withColumn("total", window_prefix_sum("n", ["id"], ["g"]))
    assert collect_sorted_tuples(
        with_prefix_sum(df, "total", col("n"), ["id"], ["g"])
    ) == collect_sorted_tuples(expected)


def test_prefix_sum_plan_has_no_join(spark):
    df = spark.range(50).selectExpr("id", "id % 3 AS g")
    totals_df = with_prefix_sum(df, "total", lit(1), ["id"], ["g"])
    assert "Join" not in physical_plan(totals_df)
    assert totals_df.columns == ["id", "g", "total"]


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right = spark.createDataFrame([(None, 3)], "key string, y int")
    assert collect_sorted_tuples(null_safe_join(left, right, ["key"], "left")) == [
        ("a", 2, None),
        (None, 1, 3),
    ]


def test_first_row_per_group_reduces_rows_before_shuffle(spark):
    first_rows_df = first_row_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"]
    )
    assert "Partial" in physical_plan(first_rows_df).split("Exchange")[1]
    assert collect_sorted_tuples(first_rows_df) == [(0, 0), (1, 1)]

"""DuckDB reference query for the closed-form job in ``demand``."""

from seriescast.plans.tables_sql import snap_to_zero_sql

REGION_FORECAST = f"""
    WITH counted AS (
        SELECT r_name AS region, o_orderdate::DATE - DATE '1970-01-01' AS x, count(*) AS n
        FROM orders
        JOIN customer ON o_custkey = c_custkey
        JOIN nation ON c_nationkey = n_nationkey
        JOIN region ON n_regionkey = r_regionkey
        WHERE o_orderdate IS NOT NULL GROUP BY ALL
    ),
    calendar AS (
        SELECT region, unnest((SELECT range(min(x), max(x) + 1) FROM counted)) AS x
        FROM (SELECT DISTINCT region FROM counted)
    ),
    lines AS (
        SELECT region, min(x) AS first_x, max(x) AS last_x,
               coalesce(covar_pop(coalesce(n, 0), x) / nullif(var_pop(x), 0), 0) AS slope,
               avg(coalesce(n, 0)) - slope * avg(x) AS intercept
        FROM calendar LEFT JOIN counted USING (region, x) GROUP BY region
    )
    SELECT region, DATE '1970-01-01' + last_x::INTEGER AS date,
           {snap_to_zero_sql("intercept + slope * (greatest(first_x, last_x - 89) + last_x) / 2")}
               AS past_mean,
           {snap_to_zero_sql("intercept + slope * (last_x + 45.5)")} AS forecast_mean,
           (forecast_mean - past_mean) / nullif(past_mean, 0) AS mean_change
    FROM lines ORDER BY forecast_mean
"""

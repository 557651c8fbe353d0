"""DuckDB reference queries for the closed-form jobs in ``district_forecasts``."""

from seriescast.plans.tables_sql import DISTINCT_DAYS, OBSERVED_DAYS, snap_to_zero_sql

WEEKDAY_TREND = f"""
    WITH history AS (
        SELECT district_id, date, deaths, isodow(date) AS weekday, date - DATE '1970-01-01' AS x
        FROM {OBSERVED_DAYS}
    ),
    means AS (
        SELECT district_id, weekday, avg(x) AS mean_x, avg(deaths) AS mean_y
        FROM history GROUP BY ALL
    ),
    fits AS (
        SELECT district_id, max(date) AS last_date,
               coalesce(
                   sum((x - mean_x) * (deaths - mean_y)) / nullif(sum((x - mean_x) ^ 2), 0), 0
               ) AS rise
        FROM history JOIN means USING (district_id, weekday)
        GROUP BY district_id HAVING count(*) >= 2
    ),
    future AS (
        SELECT district_id, rise, last_date + ahead::INTEGER AS date, isodow(date) AS weekday,
               date - DATE '1970-01-01' AS x
        FROM (SELECT *, unnest(range(1, 91)) AS ahead FROM fits)
    )
    SELECT district_id, date, {snap_to_zero_sql("rise")} AS slope,
           {snap_to_zero_sql("mean_y + rise * (x - mean_x)")} AS yhat
    FROM future LEFT JOIN means USING (district_id, weekday)
"""

DOUBLE_SMOOTHING = f"""
    WITH series AS (
        SELECT district_id, count(deaths) AS n_obs,
               max(date) FILTER (deaths IS NOT NULL) AS last_date,
               list([deaths::DOUBLE, 0] ORDER BY date) FILTER (deaths IS NOT NULL) AS steps
        FROM {DISTINCT_DAYS} GROUP BY district_id
    ),
    smoothed AS (
        SELECT district_id, last_date AS date,
               list_reduce(steps, lambda s, y: [
                   0.2 * y[1] + 0.8 * (s[1] + s[2]),
                   0.05 * (0.2 * y[1] + 0.8 * (s[1] + s[2]) - s[1]) + 0.95 * s[2]
               ]) AS final
        FROM series WHERE n_obs >= 2
    )
    SELECT district_id, n_obs, CASE WHEN n_obs >= 2 THEN 'ok' ELSE 'failed' END AS status, date,
           {snap_to_zero_sql("final[1]")} AS level, {snap_to_zero_sql("final[2]")} AS slope,
           {snap_to_zero_sql("final[1] + 45.5 * final[2]")} AS forecast_mean
    FROM series LEFT JOIN smoothed USING (district_id)
"""

"""DuckDB reference queries for the ``district_backtests`` jobs that fit no model."""

from seriescast.plans.tables_sql import OBSERVED_DAYS

FOLD_ROWS = f"""
    WITH cutoffs AS (
        SELECT district_id, last_date - back::INTEGER AS cutoff
        FROM (
            SELECT district_id, max(date) AS last_date,
                   unnest(range(180, max(date) - min(date) - 540 + 1, 90)) AS back
            FROM {OBSERVED_DAYS} GROUP BY district_id
        )
    )
    SELECT district_id, cutoff, date,
           CASE WHEN date <= cutoff THEN 'train' ELSE 'test' END AS role,
           CASE WHEN date > cutoff THEN (date - cutoff)::INTEGER END AS horizon, deaths, cases
    FROM cutoffs JOIN {OBSERVED_DAYS} USING (district_id)
    WHERE date <= cutoff + 180
    QUALIFY max(date) OVER (PARTITION BY district_id, cutoff) > cutoff
"""

CUTOFFS = f"""
    SELECT district_id, cutoff,
           row_number() OVER (PARTITION BY district_id ORDER BY cutoff)::INTEGER AS fold,
           count(*) FILTER (role = 'train') AS n_train, count(*) FILTER (role = 'test') AS n_test
    FROM ({FOLD_ROWS}) GROUP BY district_id, cutoff
"""

SEASONAL_NAIVE_ERROR_CURVE = f"""
    WITH folds AS (SELECT *, isodow(date) AS weekday FROM ({FOLD_ROWS})),
    on_weekday AS (
        SELECT district_id, cutoff, weekday, arg_max(deaths, date) AS same_weekday
        FROM folds WHERE role = 'train' GROUP BY ALL
    ),
    on_any_day AS (
        SELECT district_id, cutoff, arg_max(deaths, date) AS latest
        FROM folds WHERE role = 'train' GROUP BY ALL
    ),
    horizons AS (
        SELECT district_id, horizon, count(*) AS n_points,
               avg((coalesce(same_weekday, latest)::DOUBLE - deaths) ^ 2) AS mse
        FROM folds
        JOIN on_any_day USING (district_id, cutoff)
        LEFT JOIN on_weekday USING (district_id, cutoff, weekday)
        WHERE role = 'test' GROUP BY ALL
    ),
    counted AS (
        SELECT *, sum(n_points) OVER (PARTITION BY district_id ORDER BY horizon) AS so_far,
               greatest(1, sum(n_points) OVER (PARTITION BY district_id) // 10) AS width
        FROM horizons
    )
    SELECT here.district_id, here.horizon, here.n_points, sqrt(here.mse) AS rmse,
           CASE WHEN here.so_far >= here.width THEN sqrt(
               sum(used.mse * least(used.n_points, used.so_far - here.so_far + here.width))
                   / here.width
           ) END AS rolling_rmse
    FROM counted here
    JOIN counted used ON used.district_id = here.district_id
        AND used.so_far BETWEEN here.so_far - here.width + 1 AND here.so_far
    GROUP BY here.district_id, here.horizon, here.n_points, here.mse, here.so_far, here.width
"""

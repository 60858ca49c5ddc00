-- The columns of the week-ahead backtest that don't depend on the model.
WITH readings AS (SELECT *, max(date::DATE) OVER () - 6 AS test_start FROM {{archive}}),
hours AS (
    SELECT grp_identifiant, date_trunc('hour', date) AS hour_start, avg(bounded_percent) AS actual_percent, test_start
    FROM {{sized_readings(readings)}}
    GROUP BY ALL
)
SELECT
    grp_identifiant, hour_start, actual_percent,
    coalesce(avg(actual_percent) FILTER (hour_start < test_start)
        OVER (PARTITION BY grp_identifiant), 50) AS baseline_percent
FROM hours
QUALIFY hour_start >= test_start

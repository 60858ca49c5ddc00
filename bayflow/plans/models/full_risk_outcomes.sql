-- The examples of the full-risk backtest with their outcomes.
WITH hours AS (
    SELECT grp_identifiant, date_trunc('hour', date) AS hour_start, min(free) AS lowest_free
    FROM {{free_points}} GROUP BY ALL
)
SELECT this.*, later.lowest_free <= 0 AS became_full
FROM hours this
JOIN hours later ON later.grp_identifiant = this.grp_identifiant
    AND later.hour_start = this.hour_start + INTERVAL 1 HOUR
WHERE this.lowest_free > 0 AND this.hour_start >= (SELECT max(date)::DATE - 6 FROM {{archive}})

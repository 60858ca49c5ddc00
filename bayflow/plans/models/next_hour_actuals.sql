-- The columns of the next-hour forecast that don't depend on the model.
WITH readings AS {{decoded_feed}},
hours AS (
    SELECT grp_identifiant, date_trunc('hour', date) AS hour_start, avg(bounded_percent) AS current_percent
    FROM {{sized_readings(readings)}}
    GROUP BY ALL
)
SELECT this.*, later.current_percent AS next_percent
FROM hours this
LEFT JOIN hours later
    ON later.grp_identifiant = this.grp_identifiant AND later.hour_start = this.hour_start + INTERVAL 1 HOUR

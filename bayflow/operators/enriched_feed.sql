-- The active messages as the live table shows them, with freshness judged at the time of sending.
SELECT
    * REPLACE (strftime(measured_at, '%Y-%m-%dT%H:%M:%SZ') AS grp_horodatage),
    {{percent_free}} AS dispo_pourcentage,
    "timestamp" <= measured_at + INTERVAL 15 MINUTES AS valide
FROM (SELECT *, {{sensor_time}} AS measured_at FROM {{decoded_feed}} WHERE grp_statut > 0)

WITH both_archives AS (
    SELECT * EXCLUDE (heure, jour), 1 AS in_main FROM {{archive}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (heure, jour), 1 AS in_standby FROM {{standby}}
),
readings AS (
    SELECT * EXCLUDE (in_main, in_standby), count(in_main) AS m, count(in_standby) AS s FROM both_archives GROUP BY ALL
)
SELECT
    date_trunc('hour', date) AS hour_start,
    sum(m)::BIGINT AS n_main,
    sum(s)::BIGINT AS n_standby,
    sum(greatest(s - m, 0))::BIGINT AS n_added,
    sum(greatest(m, s))::BIGINT AS n_result
FROM readings
GROUP BY ALL

WITH points AS (
    SELECT DISTINCT ON (1, 2)
        group_id AS facility_id, date_trunc('minute', date) AS date, grp_disponible AS raw_free, grp_exploitation AS capacity
    FROM {{archive}} JOIN {{facility_identity_groups}} USING (grp_identifiant)
    WHERE grp_disponible IS NOT NULL AND grp_statut > 0 AND grp_exploitation > 0
    ORDER BY 1, 2, 3, 4
),
compared AS (
    SELECT *,
        (raw_free = lag(raw_free) OVER series AND date <= lag(date) OVER series + INTERVAL 15 MINUTES) IS NOT TRUE
            AS starts_run,
        list(raw_free::DOUBLE) OVER (series RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES FOLLOWING)
            AS around
    FROM points
    WINDOW series AS (PARTITION BY facility_id ORDER BY date)
),
centred AS (
    SELECT *, list_median(around) AS centre, count_if(starts_run) OVER (PARTITION BY facility_id ORDER BY date) AS run
    FROM compared
),
flagged AS (
    SELECT *, CASE
        WHEN raw_free > 0 AND max(date) OVER same >= min(date) OVER same + INTERVAL 120 MINUTES THEN 'stuck'
        WHEN len(around) >= 5 AND abs(raw_free - centre)
            > greatest(20, 5 * list_median(list_transform(around, lambda v: abs(v - centre)))) THEN 'spike'
        WHEN raw_free NOT BETWEEN 0 AND capacity THEN 'clamped'
        ELSE 'ok'
    END AS flag
    FROM centred
    WINDOW same AS (PARTITION BY facility_id, run)
)
SELECT
    facility_id, date, raw_free, capacity, flag,
    if(flag = 'stuck', NULL, least(greatest(if(flag = 'spike', centre, raw_free), 0), capacity)) AS free
FROM flagged

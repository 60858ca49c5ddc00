SELECT
    grp_identifiant,
    date_trunc('hour', measured_at) AS hour_start,
    count(*) AS n_measurements,
    sum(n_rows)::BIGINT AS n_rows,
    avg(value) AS moyenne_disponibilite
FROM (
    SELECT
        grp_identifiant, {{sensor_time}} AS measured_at, count(*) AS n_rows,
        last(disponibilite ORDER BY date, disponibilite) AS value
    FROM {{archive}}
    WHERE grp_identifiant IS NOT NULL AND disponibilite IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY 1, 2
)
GROUP BY ALL

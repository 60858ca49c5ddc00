SELECT
    heure,
    jour,
    count(*) AS n_rows,
    count(DISTINCT grp_identifiant) AS n_facilities,
    count(DISTINCT date_trunc('month', date)) AS n_months,
    min(date) AS first_date,
    max(date) AS last_date,
    sum(disponibilite)::BIGINT AS sum_disponibilite
FROM {{archive}}
GROUP BY ALL

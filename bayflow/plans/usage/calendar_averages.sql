SELECT
    grp_identifiant,
    grain,
    date_trunc(grain, date)::TIMESTAMP AS period_start,
    count(*) AS n_values,
    avg(disponibilite) AS moyenne_disponibilite,
    min(disponibilite) AS lowest,
    max(disponibilite) AS highest
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM {{archive}})
WHERE grp_identifiant IS NOT NULL AND disponibilite IS NOT NULL
GROUP BY ALL

SELECT
    grp_identifiant, date, grp_disponible, grp_exploitation, disponibilite,
    strftime(measured_at, '%Y-%m-%dT%H:%M:%SZ') AS grp_horodatage,
    {{percent_free}} AS dispo_pourcentage,
    date <= measured_at + INTERVAL 15 MINUTES AS valide
FROM (SELECT *, {{sensor_time}} AS measured_at FROM {{due_in_live}} ANTI JOIN {{live}} USING (grp_identifiant, date))
QUALIFY row_number() OVER (
    PARTITION BY grp_identifiant, date
    ORDER BY measured_at DESC NULLS LAST, grp_disponible DESC NULLS LAST, grp_exploitation DESC NULLS LAST,
        disponibilite DESC NULLS LAST
) = 1

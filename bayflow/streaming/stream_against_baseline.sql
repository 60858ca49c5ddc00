SELECT
    "partition", "offset", date, m.grp_identifiant, disponibilite,
    h.grp_identifiant IS NOT NULL AS matched,
    if(isfinite(moyenne_disponibilite), moyenne_disponibilite, NULL) AS usual,
    disponibilite - usual AS deviation
FROM (SELECT *, {{facility_number}} AS number FROM {{decoded_feed}} WHERE grp_statut > 0) m
LEFT JOIN hourly_means h ON h.heure = m.heure AND h.jour = m.jour AND h.grp_identifiant = m.number

SELECT
    "partition", "offset", "timestamp", octet_length(value)::INTEGER AS n_bytes,
    CASE WHEN NOT well_formed THEN 'malformed' ELSE concat_ws(',',
        CASE WHEN grp_identifiant IS NULL THEN 'no_id' WHEN {{facility_number}} IS NULL THEN 'bad_id' END,
        CASE WHEN grp_nom IS NULL OR idobj IS NULL OR grp_statut IS NULL OR grp_disponible IS NULL
            OR grp_exploitation IS NULL OR grp_complet IS NULL OR disponibilite IS NULL THEN 'missing_field' END,
        CASE WHEN grp_exploitation <= 0 THEN 'bad_capacity' END,
        CASE WHEN {{sensor_time}} IS NULL THEN 'bad_time' END,
        CASE WHEN NOT {{valid_position}} THEN 'bad_location' END
    ) END AS reasons
FROM {{decoded_feed}}
WHERE reasons <> ''

-- For each facility and minute, the active message that was sent last.
SELECT * FROM {{enriched_feed}}
WHERE grp_identifiant IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY grp_identifiant, date ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC
) = 1

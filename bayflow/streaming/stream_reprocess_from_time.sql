WITH starts AS (
    SELECT "partition", min("offset") AS start_offset FROM {{messages}} WHERE "timestamp" >= '2025-04-28' GROUP BY ALL
)
SELECT grp_identifiant, date, "partition", "offset", grp_disponible, dispo_pourcentage, valide
FROM {{enriched_feed}} JOIN starts USING ("partition")
WHERE "offset" >= start_offset AND grp_identifiant IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY grp_identifiant, date ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC
) = 1

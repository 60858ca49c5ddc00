WITH columns AS (
    SELECT 'live' AS table_name, ['grp_identifiant', 'date'] AS key, count(*) AS n_rows, unnest([
        (1, 'date', 'timestamp', count(date)),
        (2, 'grp_identifiant', 'string', count(grp_identifiant)),
        (3, 'grp_nom', 'string', count(grp_nom)),
        (4, 'grp_statut', 'int', count(grp_statut)),
        (5, 'grp_disponible', 'int', count(grp_disponible)),
        (6, 'grp_exploitation', 'int', count(grp_exploitation)),
        (7, 'grp_complet', 'int', count(grp_complet)),
        (8, 'grp_horodatage', 'string', count(grp_horodatage)),
        (9, 'idobj', 'string', count(idobj)),
        (10, 'longitude', 'double', count(longitude)),
        (11, 'latitude', 'double', count(latitude)),
        (12, 'disponibilite', 'int', count(disponibilite)),
        (13, 'dispo_pourcentage', 'double', count(dispo_pourcentage)),
        (14, 'valide', 'boolean', count(valide))
    ]) AS entry
    FROM live_readings
    UNION ALL
    SELECT 'hourly', ['heure', 'jour', 'grp_identifiant'], count(*), unnest([
        (1, 'heure', 'int', count(heure)),
        (2, 'jour', 'int', count(jour)),
        (3, 'grp_identifiant', 'bigint', count(grp_identifiant)),
        (4, 'grp_nom', 'string', count(grp_nom)),
        (5, 'latitude', 'double', count(latitude)),
        (6, 'longitude', 'double', count(longitude)),
        (7, 'moyenne_disponibilite', 'double', count(moyenne_disponibilite))
    ])
    FROM hourly_means
)
SELECT
    table_name, entry[2] AS column_name, entry[1] AS position, entry[3] AS data_type,
    list_position(key, entry[2])::INTEGER AS key_position, n_rows, entry[4] AS n_filled
FROM columns

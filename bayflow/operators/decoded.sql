-- Rows with a payload and a timestamp, followed by the archive's columns.
WITH documents AS MATERIALIZED (SELECT *, {{json_object(payload)}} AS document FROM $input),
objects AS MATERIALIZED (SELECT *, {{json_members(document)}} AS fields FROM documents),
places AS MATERIALIZED (
    SELECT *, {{json_members(location)}} AS place FROM (SELECT *, fields['location'] AS location FROM objects)
)
SELECT
    * EXCLUDE (document, fields, location, place),
    document IS NOT NULL AS well_formed,
    date_trunc('minute', "timestamp") AS date,
    {{text_field(grp_identifiant)}} AS grp_identifiant,
    {{text_field(grp_nom)}} AS grp_nom,
    {{int_field(grp_statut)}} AS grp_statut,
    {{int_field(grp_disponible)}} AS grp_disponible,
    {{int_field(grp_exploitation)}} AS grp_exploitation,
    {{int_field(grp_complet)}} AS grp_complet,
    {{text_field(grp_horodatage)}} AS grp_horodatage,
    {{text_field(idobj)}} AS idobj,
    {{coordinate(lon)}} AS longitude,
    {{coordinate(lat)}} AS latitude,
    {{int_field(disponibilite)}} AS disponibilite,
    hour("timestamp")::INTEGER AS heure,
    day("timestamp")::INTEGER AS jour
FROM places

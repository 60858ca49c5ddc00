WITH facilities AS {{located_facilities}},
pairs AS (
    SELECT a.grp_identifiant, b.grp_identifiant AS neighbour_id, {{distance}} AS distance_m
    FROM facilities a JOIN facilities b ON a.grp_identifiant <> b.grp_identifiant
)
SELECT
    grp_identifiant,
    (row_number() OVER (PARTITION BY grp_identifiant ORDER BY distance_m, neighbour_id))::INTEGER AS place,
    neighbour_id,
    distance_m
FROM pairs
WHERE distance_m <= 2000
QUALIFY place <= 3

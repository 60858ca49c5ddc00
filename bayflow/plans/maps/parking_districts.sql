WITH RECURSIVE facilities AS {{located_facilities}},
links AS (
    SELECT a.grp_identifiant AS here, b.grp_identifiant AS there
    FROM facilities a JOIN facilities b ON a.grp_identifiant <> b.grp_identifiant AND {{distance}} <= 400
),
reachable AS (
    SELECT grp_identifiant AS id, grp_identifiant AS member FROM facilities
    UNION
    SELECT id, there FROM reachable JOIN links ON here = member
)
SELECT
    id AS grp_identifiant,
    min(member) AS district_id,
    (SELECT count(*) FROM links WHERE here = id) AS n_links,
    count(*) AS n_members,
    sum(greatest(coalesce(grp_exploitation, 0), 0))::BIGINT AS district_capacity
FROM reachable JOIN facilities ON grp_identifiant = member
GROUP BY id

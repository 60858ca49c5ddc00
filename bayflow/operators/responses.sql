-- Each API response once, with the elements of its results array; those are null if it is unusable.
WITH documents AS MATERIALIZED (
    SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at), {{json_object(body)}} AS document
    FROM (SELECT DISTINCT * FROM api_snapshots)
),
objects AS MATERIALIZED (SELECT *, {{json_members(document)}}['results'] AS results FROM documents)
SELECT
    snapshot_id, source_id, fetched_at, body,
    CASE WHEN json_type(results) = 'ARRAY' THEN json_extract(results, '$[*]') END AS elements
FROM objects

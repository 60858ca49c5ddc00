-- Every element of every usable response as a decoded message.
WITH elements AS (
    SELECT
        snapshot_id,
        (generate_subscripts(elements, 1) - 1)::INTEGER AS position,
        fetched_at AS "timestamp",
        unnest(list_transform(elements, lambda element: coalesce(element::VARCHAR, 'null'))) AS payload
    FROM {{responses}}
)
SELECT * FROM {{decoded(elements)}}

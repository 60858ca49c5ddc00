SELECT
    date,
    count(*) FILTER (sink = 'archive') AS n_archived,
    coalesce(sum(disponibilite) FILTER (sink = 'archive'), 0)::BIGINT AS sum_archived,
    count(*) FILTER (sink = 'live') AS n_live,
    coalesce(sum(disponibilite) FILTER (sink = 'live'), 0)::BIGINT AS sum_live,
    count(*) FILTER (valide) AS n_fresh
FROM {{stream_live_and_archive}}
GROUP BY date

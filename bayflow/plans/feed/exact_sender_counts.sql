-- The exact number of messages of every id on every day, and the day's total.
SELECT day, grp_identifiant, (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS n_day, count(*) AS n_messages
FROM (SELECT date::DATE AS day, grp_identifiant FROM {{decoded_feed}} WHERE grp_identifiant IS NOT NULL)
GROUP BY day, grp_identifiant

-- The feed, with its instants as UTC wall-clock times and its payloads as text where they are UTF-8.
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp"), try(decode(value)) AS payload FROM feed_messages

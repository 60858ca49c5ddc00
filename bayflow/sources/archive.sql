-- The archive, with its instants as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', date) AS date) FROM archive_readings

-- Passengers per first character of a non-empty cabin.
SELECT substr(cabin, 1, 1) AS cabin_type, CAST(count(*) AS BIGINT) AS num_rows
FROM passenger_train WHERE cabin IS NOT NULL AND length(cabin) > 0 GROUP BY 1

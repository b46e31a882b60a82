-- Labelled passengers without a cabin per ticket class.
SELECT pclass, CAST(count(*) AS BIGINT) AS num_missing FROM passenger_train
WHERE cabin IS NULL GROUP BY pclass

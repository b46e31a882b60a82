-- The five labelled passengers with the smallest ids.
SELECT * FROM passenger_train ORDER BY passenger_id LIMIT 5

-- The 16 design columns over passengers with a cabin (deck not T), an age and a port.
WITH r AS (
    SELECT * FROM passenger_train
    WHERE cabin IS NOT NULL AND substr(cabin, 1, 1) <> 'T' AND age IS NOT NULL AND NOT isnan(age)
      AND embarked IS NOT NULL)
SELECT passenger_id, survived, pclass,
       CAST(sibsp = 0 AND parch = 0 AS INTEGER) AS alone,
       CAST(sex = 'female' AS INTEGER) AS female,
       CAST(age < 15 AS INTEGER) AS child,
       CAST(age >= 50 AND age < 60 AS INTEGER) AS fifties,
       CAST(age >= 60 AS INTEGER) AS seniors,
       CAST(age >= 30 AND age < 40 AS INTEGER) AS thirties,
       CAST(age >= 15 AND age < 30 AS INTEGER) AS twenties,
       CAST(substr(cabin, 1, 1) = 'B' AS INTEGER) AS cabin_b,
       CAST(substr(cabin, 1, 1) = 'C' AS INTEGER) AS cabin_c,
       CAST(substr(cabin, 1, 1) = 'D' AS INTEGER) AS cabin_d,
       CAST(substr(cabin, 1, 1) = 'E' AS INTEGER) AS cabin_e,
       CAST(substr(cabin, 1, 1) = 'F' AS INTEGER) AS cabin_f,
       CAST(substr(cabin, 1, 1) = 'G' AS INTEGER) AS cabin_g,
       CAST(embarked = 'C' AS INTEGER) AS embarked_c,
       CAST(embarked = 'S' AS INTEGER) AS embarked_s
FROM r

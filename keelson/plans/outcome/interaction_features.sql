-- Sex-by-port indicators for labelled and unlabelled passengers with a known port.
SELECT 'train' AS split, passenger_id, survived,
       CAST(sex = 'male' AND embarked = 'C' AS INTEGER) AS male_embarked_c,
       CAST(sex = 'male' AND embarked = 'S' AS INTEGER) AS male_embarked_s,
       CAST(sex = 'female' AS INTEGER) AS female
FROM passenger_train WHERE embarked IS NOT NULL
UNION ALL
SELECT 'test', passenger_id, CAST(NULL AS INTEGER),
       CAST(sex = 'male' AND embarked = 'C' AS INTEGER),
       CAST(sex = 'male' AND embarked = 'S' AS INTEGER),
       CAST(sex = 'female' AS INTEGER)
FROM passenger_test WHERE embarked IS NOT NULL

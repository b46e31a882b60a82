-- Labelled passengers with NaN ages and fares as NULL.
SELECT passenger_id, survived, pclass, name, sex,
       CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch, ticket,
       CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked
FROM passenger_train

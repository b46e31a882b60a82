-- Closed form of the no-intercept logit on disjoint indicators: per group with n rows and k
-- positives the estimate is ln(k / (n - k)) and the standard error sqrt(1/k + 1/(n - k)).
WITH g AS (
    SELECT CASE WHEN sex = 'male' AND embarked = 'C' THEN 'male_embarked_c'
                WHEN sex = 'male' AND embarked = 'S' THEN 'male_embarked_s'
                WHEN sex = 'female' THEN 'female' END AS term,
           count(*) AS n, sum(survived) AS k
    FROM passenger_train WHERE embarked IS NOT NULL GROUP BY 1)
SELECT term, ln(k / (n - k)) AS estimate, sqrt(1.0 / k + 1.0 / (n - k)) AS std_error
FROM g WHERE term IS NOT NULL AND k > 0 AND k < n

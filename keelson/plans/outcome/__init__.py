"""Outcome-model workload: profiling, feature engineering, logistic fits and scoring of
passenger records with a binary outcome.

passengers -- declared schema, NaN as missing, id and label checks, profiles
models     -- design rows, penalised and unpenalised logistic fits, scoring
queries    -- the jobs as functions of (spark, input folder)
*.sql      -- DuckDB statements of what several of them return, used by the tests
"""

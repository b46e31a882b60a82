"""Geo experiment workload: a randomised city-level ad test and its return on ad spend.

panel    -- merge of daily spend, arm assignment and daily sales; date rejects
checks   -- data checks and derived tables (missing cells, coverage, correlation, means)
models   -- month and weekday seasonality fits, the ROAS fit, significance marks
study    -- the whole job
queries  -- the jobs as functions of (spark, input folder)
*.sql    -- DuckDB statements of what several of them return, used by the tests
"""

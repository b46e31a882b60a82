"""Marketplace workload: users post jobs, providers bid, a job is booked when a bid is accepted.

load       -- declared schemas, constraint gate, quarantine, stored tables
reports    -- the KPI reports as typed DataFrames
formatted  -- their display text
export     -- the whole reporting job writing CSV files
queries    -- the jobs as functions of (spark, input folder)
*.sql      -- DuckDB statements of what several reports return, used by the tests
"""

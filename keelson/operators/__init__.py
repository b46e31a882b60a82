"""Reusable DataFrame operators.

constraints -- NOT NULL / primary-key checks and quarantine
relational  -- merges, splits, totals, grouped means, histograms, report positions
features    -- indicator, bin, one-hot and interaction columns for design rows
profile     -- column profiles, exact and approximate quantiles, value counts
linear      -- least squares from distributed normal equations, with inference
logistic    -- penalised and unpenalised logistic fits by distributed Newton steps
distributions -- Student t, normal and chi-square tails and quantiles for fitted statistics
"""

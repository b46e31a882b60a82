"""keelson: PySpark analytics for marketplace reporting, geo ad experiments and outcome models.

Every operator takes and returns Spark DataFrames; the heavy work runs as Spark SQL plans
(scans, aggregates, joins, windows) and only small fitted systems reach the driver.

Layout:
    sources    -- declared schemas, table and CSV readers, CSV writers, table replacement
    functions  -- scalar column expressions (dates, exact rounding, display text)
    operators  -- reusable DataFrame operators (constraints, relational helpers, features,
                  profiling, least squares, logistic fits)
    plans      -- the three workloads built from the operators
    llm        -- operators that prepare text corpora for language-model training
"""

__version__ = "0.1.0"

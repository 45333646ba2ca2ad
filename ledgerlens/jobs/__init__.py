"""Jobs: one function per report, taking (spark, data_dir) and returning a DataFrame.

``data_dir`` holds the input tables (invoice_events, interventions,
subcontractors). Each job composes the operators of the other packages;
DuckDB reference SQL for its result sits beside it as ``<NAME>_SQL`` and is
what the tests compare the job with.
"""

"""Ready-to-run jobs: each reads the warehouse tables from a folder and runs one query.

A job is a function of (spark, tables_dir) that returns a DataFrame. Its
parameters (periods, run dates, thresholds) have fixed defaults so that a run
is repeatable; pass others by keyword. Next to each job sits, where one can be
written, a SQL statement over the same tables stating what the job returns;
the tests compare the two.
"""

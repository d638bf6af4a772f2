"""Built-in jobs that run on a directory of tables.

Every job takes a SparkSession and the directory, and returns a DataFrame. The tables are
listed in ``tonewire.sources.tables``. Jobs that write logs or models use a new scratch folder.

Where a job's result can be specified exactly, a constant ending in ``_SQL`` follows the job and
holds the DuckDB reference query. The tests compare the two; Spark never runs that SQL.
"""

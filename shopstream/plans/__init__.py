"""End-to-end batch jobs.  Each job takes ``(spark, tables_dir)``, reads the raw tables
below ``tables_dir`` and returns its result as a DataFrame; jobs with outputs write them
below the cluster's shared checkpoint folder first."""

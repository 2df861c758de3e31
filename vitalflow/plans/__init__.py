"""Jobs: functions of ``(spark, data_dir)`` that read the tables in ``data_dir`` and
compose the operators into one result DataFrame. Nothing is collected; each job
returns a lazy plan."""

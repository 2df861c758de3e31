"""vitalflow: health time series from phone and wearable exports, processed with Spark.

Export archives are parsed into raw sample rows, merged into de-duplicated stores,
and summarised per subject into catalogues, daily aggregates that do not
double-count parallel devices, sleep nights, workout summaries and reports.
Every public operator is a lazy ``DataFrame -> DataFrame`` function; the jobs in
``vitalflow.plans`` read the tables from a folder and compose the operators.
"""

__version__ = "0.1.0"

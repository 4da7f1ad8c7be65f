"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns its result as a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each job has a ``.sql`` file of the same name with an equivalent plain SQL query, and the tests compare the results.
"""

from datetime import date

# Date of the current exports, used as the default reporting date for jobs.
DEFAULT_EXPORT_DATE = date(2024, 9, 13)

"""siftwell: data-quality ETL for delivered retail feeds, built on Spark.

Every operator is a DataFrame -> DataFrame function (Column -> Column for the
scalar helpers in :mod:`siftwell.functions`), so the work runs on executors and
Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"

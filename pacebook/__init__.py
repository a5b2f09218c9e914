"""pacebook: marathon results and qualifying-standard analytics on Apache Spark.

The library turns three raw tables (runner results, a race calendar and the qualifying
standards) into staged, clean, joined and judged tables, then into qualifier aggregates,
report tables and a binomial regression. Every step is a DataFrame -> DataFrame function;
only the modules under ``plans`` and ``streaming`` read or write paths, and the caller owns
the SparkSession.
"""

__version__ = "0.1.0"

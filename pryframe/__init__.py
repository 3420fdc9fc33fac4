"""pryframe: exploratory analytics and data preparation as Spark DataFrame jobs.

Operators are plain ``DataFrame -> DataFrame`` functions and ``Column`` builders
that compose with ``df.transform``.  Domain jobs in :mod:`pryframe.plans` read
Parquet tables from a folder given by the caller and return result DataFrames.
"""

__version__ = "0.1.0"

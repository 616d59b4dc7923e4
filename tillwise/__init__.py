"""Retail purchase analytics and article recommendations on PySpark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame transformations, ``sources``
reads and writes tables, and ``plans`` and ``streaming`` compose them into jobs that run on a directory of tables.
"""

__version__ = "0.1.0"

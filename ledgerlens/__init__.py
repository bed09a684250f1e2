"""Reconcile tracked purchase events against the order ledger with Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, ``sources`` reads and writes tables, ``streaming`` runs the streaming jobs and
``plans`` composes them into jobs over a directory of tables.
"""

__version__ = "0.1.0"

"""Spark jobs for preparing customer data, training churn models and monitoring them in production.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` reads tables and
``storage`` persists them. ``plans`` and ``streaming`` compose these into jobs that read from one directory
and write to another.
"""

__version__ = "0.1.0"

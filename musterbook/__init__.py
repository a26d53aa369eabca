"""Clean, load, validate and report on employee records with PySpark."""

__version__ = "0.1.0"

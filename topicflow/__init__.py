"""Clean, enrich, monitor and analyse topics of JSON records with PySpark."""

__version__ = "0.1.0"

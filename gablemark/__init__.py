"""Home price modelling on Spark: validate, clean, profile, train, score and monitor."""

__version__ = "0.1.0"

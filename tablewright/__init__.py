"""Profile, clean, encode and split tables, and compare regression models, on Spark."""

__version__ = "0.1.0"

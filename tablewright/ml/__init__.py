"""Estimators and models implemented as persistable ``pyspark.ml`` pipeline stages."""

"""Recommenders as ``pyspark.ml`` stages, supporting pipelines, cross-validation and MLlib model persistence."""

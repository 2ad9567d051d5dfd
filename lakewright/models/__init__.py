"""Distributed model training on Spark, and batch scoring with built-in or user-supplied models."""

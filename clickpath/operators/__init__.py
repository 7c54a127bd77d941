"""Operators: sessionization, attribution, metrics, reports, models and sketches.

Each operator is a DataFrame -> DataFrame function built from Spark expressions.
"""

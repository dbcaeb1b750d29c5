"""Spark ML models that complement keyword rules and simple aggregations."""

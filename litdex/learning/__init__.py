"""Spark ML models that complement the rule-based logic."""

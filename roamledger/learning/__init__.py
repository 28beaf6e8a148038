"""Spark ML models for customer and order predictions, trained on the marts."""

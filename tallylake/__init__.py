"""Spark pipelines for subscription billing data, from saved API responses to month-end revenue reports."""

"""Spark jobs that clean, integrate and analyse transaction data in a layered lakehouse."""

"""Cleaning, data quality checks and daily summary for the landing feed, a CSV of company transactions."""

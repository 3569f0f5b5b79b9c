"""Features, segments, predictions and purchase patterns for data science. No output contains PII."""

"""PII masking, tokenization and role-based access control that keep customer records usable."""

"""Source ingestion into the raw and bronze layers, change data capture, and audit logging."""

"""Silver layer: transactions from two independently designed sources, conformed to one canonical model."""

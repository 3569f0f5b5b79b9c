"""Graph construction and traversal for customers, products and transactions."""

"""Daily pipeline that processes all three sources through every lakehouse layer."""

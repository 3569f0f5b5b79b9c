"""Generic DataFrame transformations that are independent of any particular table.

All operators are designed for skewed data, where a single key may account for a large share of the rows. None of
them sends all of a hot key's rows to one task, and none drops rows to avoid doing so.
"""

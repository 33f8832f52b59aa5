"""Generic DataFrame operators with no taxi-specific logic.

All operators are designed for skewed keys. They aggregate before shuffling and, where ordering is
required, first split each key's rows into buckets of bounded size.
"""

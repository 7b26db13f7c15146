"""DataFrame transformations.

None reads the system clock or modifies a stored table, but some eagerly run a count or checkpoint.
"""

"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Operators read only their documented input
columns, so extra columns cannot cause name collisions.
"""

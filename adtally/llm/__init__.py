"""Operators that turn a text corpus into training data for language models.

Each operator selects only the columns it needs, so extra columns cannot cause name collisions.
Null text is treated as empty, and empty input produces an empty result with the usual schema. The
rest of the library does not depend on this package.
"""

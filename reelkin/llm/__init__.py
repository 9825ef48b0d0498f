"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` and ``text`` columns, read only their documented columns and ignore
all others. `jobs` applies them to a data directory. Nothing else in the library depends on this package.
"""

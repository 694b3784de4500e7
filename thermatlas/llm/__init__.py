"""Operators that prepare text for training language models. The rest of the library does not depend on them.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null text
is treated as empty, every row produces a result even if its ID is null or duplicated, extra columns are ignored
regardless of their names, and an empty input produces an empty result with the usual schema.
"""

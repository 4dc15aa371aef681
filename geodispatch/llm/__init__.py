"""Operators that turn a text corpus into training data for language models.

A documents table has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- empty input produces an empty result with the usual schema;
- other columns are never read, so their names cannot collide with columns that an operator creates.

No other part of the library imports this package. See README.md in this directory for usage.
"""

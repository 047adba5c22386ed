"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. IDs may be duplicated or
missing. A *word* is a sequence of characters other than ASCII whitespace (space and the control
characters from tab to carriage return). Nothing else in the library depends on this package.
"""

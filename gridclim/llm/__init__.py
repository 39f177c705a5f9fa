"""Prepare a text corpus for language model training: filter, deduplicate, redact and pack.

Documents are rows with a long ``doc_id`` and a ``text`` column. Each operator selects its required
columns before adding new ones, so extra input columns never cause name collisions. Empty input
produces empty output, and null text is always treated as an empty string.

Nothing else in the library depends on this subpackage.
"""

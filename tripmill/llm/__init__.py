"""Prepare text for training language models: filter, deduplicate, scan, format, count, pack and store it.

A *documents* table has at least an integer ``doc_id`` and a ``text`` column. Operators read only the
columns they specify, so extra columns never cause name conflicts. Null text is treated as an empty
string, and texts are never truncated.
"""

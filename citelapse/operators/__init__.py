"""Analyses that take DataFrames and return DataFrames.

``edges`` is ``(src, dst)`` and ``dates`` is ``(node_id, pub_date, pub_year)``. Both are raw inputs:
nulls, duplicates and self-citations are allowed. ``graph.CitationGraph`` is the cleaned view of both.
"""

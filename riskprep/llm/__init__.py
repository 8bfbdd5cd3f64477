"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and packing.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. ``queries`` applies each operator
to stored tables. Nothing else in riskprep depends on this package.
"""

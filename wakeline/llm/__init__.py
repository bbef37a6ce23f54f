"""Text corpus and embedding preprocessing for language model training.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns; vector operators take one
with ``vec_id`` and ``embedding``. Nothing else in the library imports this package.
"""

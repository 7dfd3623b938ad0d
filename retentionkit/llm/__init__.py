"""Preparation of language-model training data: counting, cleaning, matching, packing and sharding documents.

Every operator takes a DataFrame of documents and returns a DataFrame.  A
document table has a `doc_id`, a `text` and any further columns; a NULL text
counts as an empty one unless an operator says otherwise.
"""

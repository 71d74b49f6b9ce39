"""Text corpus preprocessing for language-model training: filter, deduplicate, tokenize, pack.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Scoring operators preserve all input rows and columns and append their output columns, overwriting
any input columns with the same names. Nothing else in the library depends on this package.
"""

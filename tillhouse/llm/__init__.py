"""Operators that turn a text corpus into training data for language models.

Text operators take a DataFrame with `doc_id` and `text`; vector operators take one with `vec_id`
and `embedding`. Other columns are ignored regardless of name, unless an operator documents that it
passes them through. Nothing outside this package depends on it.
"""

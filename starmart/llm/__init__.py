"""Text corpus preprocessing for language model training.

The operators take a DataFrame with `doc_id` and `text` columns. Null text is treated as empty.
Nothing else in the library imports this package.
"""

"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They select only the columns
they need, so extra input columns never collide with internal ones. Empty input yields empty output, and null
text is treated as an empty string. No other part of the library depends on this package.
"""

"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenization and sharding.

Operators take DataFrames with ``doc_id`` and ``text`` columns; ``jobs`` applies them to tables in an input directory.
Nothing else in the library depends on this package.
"""

"""Text corpus preparation for language model training: filter, deduplicate, tokenize, pack and shard.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. They read only their
documented columns, so other columns can have any name. Every row is treated as a document, including duplicate
rows and rows with a null id or text. Empty input produces an empty result.
"""

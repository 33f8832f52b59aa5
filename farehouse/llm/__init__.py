"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- They read the ``doc_id`` and ``text`` columns. Other columns are ignored or passed through.
- Null text is treated as empty, and text is never truncated before processing.
- A null ``doc_id`` sorts last. Rows with the same ID and text are treated as one document.
"""

"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Character-level operators decode invalid UTF-8 as U+FFFD.
- A null ``doc_id`` is passed through, and duplicate rows are treated as separate documents.
- Extra columns never affect the result. Output columns overwrite existing columns of the same name.
- Empty input produces an empty result with the usual schema.
"""

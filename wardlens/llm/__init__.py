"""Corpus preprocessing for language-model training: filtering, deduplication, tokenisation and sharding.

The text operators take a DataFrame of *documents* with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as empty, and long texts are never truncated.
- Each input row produces one output row, including duplicate rows and rows with null or duplicate ids. Results
  include ``text_hash`` alongside ``doc_id`` to distinguish different texts with the same id.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

"""Prepare a text corpus for training a language model: filter, deduplicate, redact and pack it.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string, and long text is never truncated.
* Each row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
* Empty input produces an empty result with the same output schema.
* Extra columns, regardless of name, are omitted from reports and pass through filters unchanged.
"""

"""Text corpus preparation for language-model training.

The operators take a DataFrame with ``doc_id`` and ``text`` columns and share these conventions:

* Null text is treated as an empty string. Texts are never truncated.
* Rows with a null ``doc_id`` cannot be identified in the output and are skipped.
* Other columns are never read, regardless of name. Functions that return documents preserve them.
* Empty input produces an empty result with the usual schema.

Sharding and manifests operate on entire rows and document their exceptions to these conventions.
Each operator documents how it handles ties and duplicate rows.
"""

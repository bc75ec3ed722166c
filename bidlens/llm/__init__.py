"""Operators that prepare text corpora for training language models.

Document operators read the columns ``doc_id`` and ``text``. Page operators read ``page_id``,
``url`` and ``html``. Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and long texts are never truncated.
- IDs may be null or duplicated. Every input row is a document, and null IDs sort last.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of name. Functions that filter documents preserve them.
"""

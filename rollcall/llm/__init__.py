"""Prepare a text corpus for training: extraction, filtering, deduplication, scanning and mixing.

The operators read ``doc_id`` and ``text`` from any DataFrame that has them and ignore all other
columns, regardless of name. Unless an operator documents otherwise:

- it returns one row per input row, and no rows for empty input;
- null text is treated as an empty string, and long text is never truncated;
- a *document* is identified by its id and text. Rows that match on both are duplicates and get the
  same result. Rows that share only an id, or have no id, are distinct documents; null ids sort
  last.

Nothing outside this package depends on it.
"""

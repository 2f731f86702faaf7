"""Operators that prepare a text corpus for training language models.

All operators handle edge cases as follows; operator-specific cases are covered in their docstrings.

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full. A task needs memory for a small multiple of its longest text.
- Operators that add columns return one row per input row, including duplicate rows and null ids. An output
  column overwrites an input column of the same name; all other columns pass through.
- Operators that filter, upsample or rewrite rows return exactly the input columns.
- Empty input produces an empty DataFrame with the usual output schema.
"""

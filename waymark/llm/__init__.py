"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Unless documented otherwise:

- documents have ``doc_id`` and ``text`` columns, and null text is treated as an empty string;
- a word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return;
- texts of any length are processed without truncation, and empty input produces empty output;
- other columns are never read, and an added column replaces an input column of the same name.

No module outside this package imports it.
"""

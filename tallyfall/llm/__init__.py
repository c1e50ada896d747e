"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- text is never truncated, regardless of length;
- each input row produces one output row, even if it is a duplicate or has a null id; empty input gives empty output;
- other columns pass through unchanged, unless overwritten by an output column of the same name.
"""

"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Null text
is treated as empty, texts are never truncated, and empty input produces empty output.

- Operators that *annotate* return every input row with all its columns, regardless of id and
  including duplicates. Their output columns overwrite input columns of the same name.
- Operators that *select* return input rows with the input columns unchanged.
- Operators that *report* return only their own columns and ignore all other input columns.

Rows with the same id and text are the same document. Rows that share only an id are different
documents, and null ids sort last.
"""

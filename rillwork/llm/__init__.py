"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of
name. Null texts are treated as empty, null ids are passed through, duplicate rows are processed once per
occurrence, and empty input produces empty output. Texts are never truncated.
"""

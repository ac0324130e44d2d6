"""Prepare text corpora for training language models: filter, deduplicate, scrub and tokenize.

Document tables have an integer ``doc_id`` column and a ``text`` column. Every operator:

- processes texts of any length without truncation, and returns empty output for empty input;
- reads only the named columns, so extra columns never collide with its internal ones;
- documents how it handles nulls, ties and duplicate rows.

Nothing else in the library imports this package.
"""

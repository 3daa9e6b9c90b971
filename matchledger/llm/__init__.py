"""Operators that turn web pages and documents into training data for language models.

Documents have `doc_id` and `text` columns; pages have `page_id`, `url` and `html`. Operators read
only their documented columns, so inputs may include extra columns with any name. Functions that
filter or rewrite documents return exactly the input columns.

Nothing else in the library depends on this package.
"""

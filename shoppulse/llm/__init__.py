"""Operators that prepare text for language-model training.

Each module holds one operator over a table with ``doc_id`` and ``text`` (or
``page_id`` and ``url``); ``queries`` applies them to a folder of tables.
Nothing else in the library imports this subpackage.
"""

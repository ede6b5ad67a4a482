"""Operators that prepare documents for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``); ``queries`` applies them to a
folder of tables.  Nothing outside this subpackage imports it.
"""

"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them to a
folder of tables. All operators take a DataFrame with ``doc_id`` and ``text`` columns, ignore
every other column, and read each text whole.
"""

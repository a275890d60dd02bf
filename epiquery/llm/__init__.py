"""Training-data operators: formatting, tokenizing, filtering, deduplicating and extracting text.

Each module holds one operator with its general interface and the ``*_job``
that applies it to a folder of tables.  Nothing outside this package imports it.
"""

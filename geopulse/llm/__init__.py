"""Preparing text corpora for language-model training.

Each module holds one operator: ``DataFrame`` in, ``DataFrame`` or files out.
``queries`` applies them to a folder of tables.  Nothing outside this package
imports it.
"""

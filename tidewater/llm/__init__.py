"""Corpus preparation for language-model training.

Each module holds one operator over a documents table (or embeddings table);
``jobs`` applies them to the tables of a folder.  Nothing else in the library
depends on this subpackage.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or of chat
turns); `jobs` applies them to a folder of tables. Operators select the columns
they name and ignore all others, so extra input columns never clash with
the columns they return.
"""

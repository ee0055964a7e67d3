"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator. Operators take a DataFrame with an integer id
column and a text (or html, or url) column, read only those columns, and return
their own columns, so other columns of the input may have any name. Rows without
an id cannot be referred to and give no result row. `queries` applies each
operator to the tables of a folder.
"""

"""Preparing text and web pages for language-model training, as Spark jobs.

Each module holds one operation over a table of documents or pages; ``queries``
applies them to the tables of a folder.  Operators take DataFrames and column
names, read a null text as an empty one and ignore columns they do not name.
"""

"""Preparing text corpora for language-model training, as Spark jobs over a documents table.

Each module holds one operator on DataFrames; ``jobs`` applies them to the tables of a folder.
"""

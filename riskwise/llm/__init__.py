"""Preparing text corpora for language-model training.

One module per operator; ``queries`` applies each of them to a folder of
tables.  Nothing else in the library imports this package.
"""

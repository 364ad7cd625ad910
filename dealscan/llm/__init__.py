"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each of them, with
production settings, to the tables of a data folder. Nothing else in the library imports this package.
"""

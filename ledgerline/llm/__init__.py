"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents and names of its id and text
columns, runs on Spark at any size, and states in its docstring what it does
with NULL, empty, repeated and very long texts.
"""

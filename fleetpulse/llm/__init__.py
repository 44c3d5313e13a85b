"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame and column names and works on whole texts. The
functions in ``queries`` apply the operators to the tables of a data folder.
"""

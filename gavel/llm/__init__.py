"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents; :mod:`gavel.llm.jobs`
applies them, with production parameters, to the tables of one folder.
Nothing outside this package imports it.
"""

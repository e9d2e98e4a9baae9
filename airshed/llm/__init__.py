"""Preparation of text corpora for training language models.

Each module holds one operation on tables of documents, pages or conversations, with a
general interface on DataFrames and a job of ``(spark, folder)`` that applies it to the
tables of a folder.
"""

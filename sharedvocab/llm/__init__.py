"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions of DataFrames, and a query that
applies it to the tables of a data folder.
"""

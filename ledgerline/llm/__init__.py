"""Preparation of text corpora for language-model training.

Each module holds one operator as functions from DataFrames to a DataFrame, and a
function of (spark, data folder) that applies it to the whole table it is meant for.
"""

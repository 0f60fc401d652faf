"""Corpus preparation for language-model training: scans, dedup, mixing, sharding, scoring.

Each module holds one operator over DataFrames of documents; ``queries`` applies
the operators to the tables of a data folder.  Ids identify documents: rows that
repeat an id are read as parts of one document unless an operator says otherwise.
"""

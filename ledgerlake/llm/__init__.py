"""Preparation of training data for language models: filtering, deduplication, mixing, packing, archives.

Every module holds one operator on DataFrames; ``queries`` applies each to the tables of a folder.
"""

"""Operators for preparing training text: scoring, filtering, matching,
sharding and encoding documents.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them
to the tables of a folder.  Texts are read as UTF-8 bytes, a null text as an
empty one, and only the named columns of a table are used, so further columns
never clash.
"""

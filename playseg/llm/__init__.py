"""Operators for preparing text corpora: sketches, joins, scans, scoring, mixing, sharding.

Each module holds one operator with a general DataFrame interface; ``jobs`` applies them to a
folder of tables.
"""

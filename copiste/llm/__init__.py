"""Operators that prepare text for training language models.

Each module is one DataFrame-to-DataFrame operator; ``queries`` applies them to the tables
of a folder. Nothing outside this package imports it.
"""

"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to the tables of a folder.
"""

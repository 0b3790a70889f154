"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.  Nothing else in the library imports
this subpackage.
"""

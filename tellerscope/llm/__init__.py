"""Operators that turn raw text tables into training data for language models.

Each module holds one operator with its own general interface; ``queries`` runs
each of them over the standard tables of a folder.
"""

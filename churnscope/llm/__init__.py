"""Operators for text corpora that language models are trained on.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Null texts count as empty throughout.
"""

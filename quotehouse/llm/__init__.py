"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them to whole
folders of tables. Operators take DataFrames, leave their inputs as they are and ignore columns
they do not know.
"""

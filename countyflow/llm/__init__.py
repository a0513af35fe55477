"""Operators that turn a table of documents into training data for language models.

Each module holds one operator over DataFrames; ``countyflow.llm.jobs``
applies them to a folder of tables.
"""

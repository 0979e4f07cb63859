"""Operators that prepare text, pages, vectors and chats for training language models.

Every operator takes DataFrames and column names, reads only the columns it is
told to, and returns a DataFrame. ``queries`` applies each one to whole tables.
"""

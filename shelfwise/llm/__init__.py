"""Operators that turn crawled text into a training corpus, and the jobs that run them.

Each module holds one operator with its own interface; `queries` applies them to
the tables of a data folder.  Nothing outside this package imports it.
"""

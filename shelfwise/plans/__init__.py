"""Whole jobs over a data folder.

Each job takes the session and the folder holding the Parquet tables, reads
what it needs with declared schemas, and returns its result as a DataFrame
(lazy wherever the job has no side effects).  Jobs that must write outputs take
an output folder; when none is given they write under a fresh folder inside the
session's shared checkpoint folder.
"""

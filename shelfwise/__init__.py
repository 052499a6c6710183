"""shelfwise: offline recommendation experiments on Spark.

Clean and split a user-item interaction log, fit popularity and alternating
least squares models, produce each reader's top unseen books, and score them
with ranking metrics -- all as DataFrame plans that Catalyst optimizes and the
cluster executes.  Subpackages:

- ``functions``: column expressions (portable hash, rating rules, metrics).
- ``sources``: table readers, CSV line parsing, report and table writers.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: whole jobs over a data folder, composed from operators.
- ``streaming``: the incremental (Structured Streaming) versions of jobs.
"""

__version__ = "0.1.0"

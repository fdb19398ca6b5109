"""Activity analytics for a document repository, built on Spark DataFrames.

The package turns a repository's raw activity (monthly tab-separated exports, a
JSON event topic, stored document versions and a control topic) into popularity
counts, a user-document interest graph, trending windows, implicit ratings with a
matrix-factorisation recommender, and a table of the names mentioned in document
text.  Every operator is a plain ``DataFrame -> DataFrame`` function, so batch
jobs and Structured Streaming jobs share the same logic.

Layout:

* ``docpulse.functions``  column expressions (JSON objects, node ids, UTC time)
* ``docpulse.sources``    readers for the raw inputs and result-table writers
* ``docpulse.operators``  the analytics, one module per subject
* ``docpulse.plans``      batch jobs over a folder of input tables
* ``docpulse.streaming``  live jobs over the activity and control topics

``python -m docpulse --list`` lists the jobs; ``python -m docpulse JOB FOLDER --out PATH`` runs one.
"""

__version__ = "0.1.0"

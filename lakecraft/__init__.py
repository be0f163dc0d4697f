"""lakecraft: turn raw car-retail landing data into clean lake tables and dashboard metrics on Spark.

Sub-packages:

* ``functions``  - Column -> Column helpers (timestamps, numbers, text, user agents, tokens).
* ``operators``  - DataFrame -> DataFrame cleaning, deduplication, medians, sessions, quality rules.
* ``sources``    - readers for the raw feeds (CSV, SQLite, text logs, JSON) and their schemas.
* ``lake``       - publishing, reading and registering lake tables.
* ``plans``      - the dataset pipelines and the analytics built on them.
* ``streaming``  - incremental loads of landing files with Structured Streaming.
"""

__version__ = "0.1.0"

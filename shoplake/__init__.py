"""shoplake: an online shop's batch and streaming data jobs on Apache Spark.

The batch side loads the shop's eight landing tables, repairs known defects,
checks keys and domains, publishes the cleaned tables to a Parquet lake,
registers catalog tables and staging views and runs the declared data tests.
The streaming side decodes the clickstream topic, summarises each session per
30-second window and flags bot-like sessions.

Sub-packages:

* ``functions``  column expressions (timestamp parsing, money, JSON events)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, checks, sessions)
* ``sources``    readers and writers (Parquet landing, CSV, JDBC, lake, streams)
* ``plans``      whole jobs composed from the above, one function per job
* ``streaming``  Structured Streaming jobs (sessionizer, re-publication)
"""

__version__ = "0.1.0"

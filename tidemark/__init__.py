"""tidemark: event-stream and change-log analytics on Spark.

Operators are plain functions from DataFrames to DataFrames, built on Spark SQL
and Structured Streaming. Sub-packages:

* ``sources``   - readers and writers: click streams, web logs, change topics,
                  device feeds, keyed tables.
* ``functions`` - column expressions shared by the operators (window ends,
                  string hashes, lenient number parsing).
* ``operators`` - batch operators: windowed counts, top-k, distinct visitors,
                  change-data replication, sequence detectors, lateness.
* ``streaming`` - Structured Streaming forms of the operators with
                  checkpointed state.
* ``plans``     - jobs that bind the operators to the billing, behaviour and
                  device tables; each takes ``(spark, table_dir)``.
"""

"""Jobs bound to the tables: each takes ``(spark, table_dir)`` and returns a DataFrame.

``table_dir`` is a folder holding one Parquet file per table
(``behavior_log.parquet``, ``sensor_readings.parquet``, ...).

* ``behaviour`` - click stream, access log, ad clicks, orders and payments.
* ``events``    - marketing windows, failures, as-of values and gates on the
                  shared event table.
* ``sensors``   - temperature feed: SQL views, window statistics, alerts,
                  patterns and late data.
* ``devices``   - hourly voltage lines: cleaning, grades and run alerts.
* ``billing``   - change-topic counts, audits, lookups and keyed scans.
* ``changes``   - change-data routing and the table, cell and document replicas.
"""

"""cardwise: card-transaction warehouse jobs on Spark.

The package takes raw card transactions, cardholder change logs, customer
and staff exports and raw text lines from files or databases to cleaned,
partitioned and scored warehouse tables. Every job is a plain function over
Spark DataFrames, so Catalyst plans, prunes and distributes the work.

Subpackages:

* ``sources``   - readers and writers: CSV, text lines, JDBC, catalog tables,
                  JSON records, key/value job output, file inventories.
* ``functions`` - column-level helpers (age, tokens, number parsing, hashes).
* ``operators`` - DataFrame-level operators: cleaning, joins, aggregation,
                  table maintenance, loads, fraud model, metrics, statistics.
* ``streaming`` - Structured Streaming versions of the incremental loads.
* ``plans``     - named end-to-end queries over a folder of Parquet tables.
"""

__version__ = "0.1.0"

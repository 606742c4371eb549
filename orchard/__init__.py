"""orchard: stream analytics for an online fruit shop on Spark.

Every job is a plain function from DataFrames to a DataFrame, built from
Spark's DataFrame API so that Catalyst plans it, and written to give the same
answer on a stored table as on the table's replay as a stream.

Subpackages:

* ``sources``   - declared schemas, batch readers and stream readers.
* ``functions`` - column expressions: money, time, JSON decoding, record text.
* ``operators`` - reusable DataFrame operators: de-duplication, ordered
  running work, time and count windows, joins, day windows and rankings.
* ``plans``     - the shop's queries, one function per query, each taking
  ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs: typed stream sources, upserting
  sinks, resumable aggregates, stateful alerts.
"""

__all__ = ["session"]

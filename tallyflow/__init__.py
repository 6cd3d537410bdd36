"""tallyflow: counting production output over tables and streams with Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``   readers for production events, message topics and the keyed store
* ``functions`` column expressions (tolerant JSON parsing, event time, append)
* ``operators`` batch operators: running totals, cubes, watermarks, windows,
                sessions, keyed-store operations, message classification
* ``sinks``     writers for CSV, text reports, JDBC tables, topics and stores
* ``streaming`` Structured Streaming jobs built on the same operators
* ``plans``     whole jobs taking ``(spark, folder)`` and returning a DataFrame
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

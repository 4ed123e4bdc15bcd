"""City weather and air-quality analytics on Spark.

The package turns raw hourly weather payloads and daily pollutant means into
hourly, daily and mart tables, runs the load jobs that land new fetches and
upsert daily means, and checks the tables before and after each write.

Subpackages:

* ``sources``   - declared table schemas, table readers, the warehouse layout
                  and the fetch transports.
* ``functions`` - column expressions: JSON series, time labels and zones,
                  exact decimal means, request URLs.
* ``operators`` - DataFrame transforms: weather, air quality, cities, marts,
                  time zones and data-quality checks.
* ``plans``     - jobs that read and write tables: ingest, upsert, model
                  build, tests and the daily refresh.
* ``streaming`` - Structured Streaming versions of the hourly unpack and the
                  air-quality upsert.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

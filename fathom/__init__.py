"""fathom: DataFrame and Structured Streaming jobs for operational analytics on Spark.

Sub-packages:

* ``sources``   - declared-schema readers, file catalogues, landing loads, XML and workbook readers.
* ``functions`` - Column-level helpers (string cleansing, time, binary, JSON).
* ``operators`` - reusable ``DataFrame -> DataFrame`` operators (dedup, sessions, changes, quality,
  joins, statistics, spatial, graphs, images, generators, ML).
* ``sinks``     - writers that never overwrite what a plan still reads.
* ``streaming`` - incremental ingest, running counts and stateful top-n over file streams.
* ``plans``     - the named jobs that bind operators to the operational tables.
"""

__version__ = "0.1.0"

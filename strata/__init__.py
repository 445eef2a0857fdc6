"""strata: a Spark-native lakehouse toolkit.

Moves sales tables through bronze (raw extract files), silver (keyed, cleaned
tables with audit columns) and gold (star-schema dimensions and a wide fact),
and keeps the control data around it: a source registry, a run log and
per-batch column profiles.

Packages:

- ``strata.functions``: column expressions (file-name parsing, NULL defaults,
  prefixes, durations, text clean-up).
- ``strata.sources``: reading landed tables and files, JDBC, CSV, landing.
- ``strata.operators``: DataFrame -> DataFrame operators (cleansing, type
  inference, merge, profiling, star joins, load control, watermarks).
- ``strata.plans``: jobs over whole table sets, each a function of
  ``(spark, root)`` where ``root`` is the folder holding the tables.
- ``strata.streaming``: Structured Streaming jobs (file-by-file silver loads,
  run notifications).
"""

__version__ = "0.1.0"

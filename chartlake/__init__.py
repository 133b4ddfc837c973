"""chartlake: cleaning, reporting and ingest of video-game chart data on Spark.

The library is a set of plain functions over ``pyspark.sql.DataFrame``:

* ``chartlake.functions``  - ``Column`` expressions (text keys, strict and
  lenient parsing, region labels, exact sums).
* ``chartlake.operators``  - table-agnostic transforms (drop/fill/cast, top-k,
  latest-per-key, duplicates, connected components, a score estimator).
* ``chartlake.sources``    - CSV readers and writers, the landing-folder
  reader with per-file header binding, partitioned tables.
* ``chartlake.plans``      - the chart analyses, the shop analyses, data
  quality checks and the whole cleaning / report / export jobs.
* ``chartlake.streaming``  - Structured Streaming jobs over landed files and
  chart rows.

Every function uses the caller's ``SparkSession``; nothing stops the session,
prints, or collects table data to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

"""sensorlag: relate weather-station observations to a city's hourly air quality on Spark.

The package turns raw delivered text (observation lines, air-quality export lines,
fixed-width station listings and compressed archives) into clean, gap-filled time
series, aligns them at any lag, correlates every weather measure with the target,
and trains and evaluates regression forests.  Everything is a DataFrame
transformation, so Spark plans, partitions and distributes the work.

Layout:

* ``functions``  -- column expressions (field extraction, lenient typing, statistics).
* ``sources``    -- table readers and the archive decoder.
* ``operators``  -- DataFrame -> DataFrame building blocks (ingest, fill, align, correlate, ...).
* ``plans``      -- named jobs that read a data folder and return a result table.
* ``streaming``  -- Structured Streaming versions of the ingest and correlation jobs.
"""

__version__ = "0.1.0"

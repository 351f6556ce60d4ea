"""fleetwatch: drone-fleet telemetry processing on Apache Spark.

Drones publish JSON status messages (position, battery, temperature and an
optional parking-violation code) on a telemetry topic, evidence images on an
image topic, and offices upload ``;``-separated history files.  This package
validates and archives those inputs, routes urgent violations to an alert
topic and a notification outbox, archives history lines and images, and
answers the fleet questions over the archive.

Layout:

* ``functions``  column expressions (JSON decoding, number formatting,
  delimited records, history fields, image keys, labels)
* ``sources``    topic and file readers, batch sinks
* ``operators``  DataFrame -> DataFrame transforms (validation, analytics,
  history, images, capture quality)
* ``streaming``  Structured Streaming jobs with checkpoints
* ``plans``      named jobs over a folder of input tables, ``(spark, folder)``
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

"""netgauge: distributed analytics for internet speed-test measurements.

Speed-test results land as JSON documents.  netgauge reads them under a fixed
nested schema, curates them into a flat table, keeps event-time window and
day-of-week summaries, and serves the reporting views (trend, gauges, weekday
heatmap) as lazy Spark plans that stay distributed from source to result.

Sub-packages:

* ``functions`` - column expressions (event-time parsing, calendar parts,
  megabytes, score caps, quality bands).
* ``operators`` - DataFrame -> DataFrame building blocks (curation, summaries,
  window series, reports, data-quality audits, sketches).
* ``sources`` - readers and writers (JSON landing documents, JSON Lines
  exports, table scans and sinks).
* ``streaming`` - the Structured Streaming jobs that keep the raw, curated,
  recent and weekday tables up to date.
* ``plans`` - ready-made jobs that read a folder of tables and return a result.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "schema", "session"]

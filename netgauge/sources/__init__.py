"""Readers and writers for measurement data.

* :mod:`netgauge.sources.tables` - load tables from a folder, fresh table scans.
* :mod:`netgauge.sources.json_docs` - JSON landing documents and JSON Lines
  exports, as files or as text held in a table column.
* :mod:`netgauge.sources.sinks` - append and snapshot sinks, JSON Lines export.
"""

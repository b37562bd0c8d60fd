"""loglens: access-log, listening and text analytics as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (log patterns, field extraction, time).
- ``sources``: table readers, text and TSV files, counter sinks, the request store.
- ``operators``: DataFrame-to-DataFrame building blocks (hits, parsing,
  numbering, counters, traffic, text, listening, sketches, recommendations).
- ``plans``: the named jobs, each a function of (spark, table_root).
- ``streaming``: Structured Streaming versions of the counters and loads.
"""

__version__ = "0.1.0"

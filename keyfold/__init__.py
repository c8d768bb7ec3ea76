"""keyfold: change-data-capture replication on Spark.

Read a log of JSON database change records (Kafka-shaped rows with ``key``,
``value``, ``topic``, ``partition``, ``offset`` and ``timestamp``), parse it
with a declared or inferred schema, decode binary primary keys, and keep a
keyed table up to date with ordered, replay-safe upserts.

Sub-packages:

* :mod:`keyfold.functions` -- column expressions: key decoders, record schemas
  and envelope parsing.
* :mod:`keyfold.sources` -- reading change logs (batch and streaming),
  starting offsets and recorded micro-batch ranges.
* :mod:`keyfold.operators` -- DataFrame-to-DataFrame building blocks such as
  latest-row-per-key and ordered scans that stay balanced under skew.
* :mod:`keyfold.sinks` -- the keyed table (create, upsert, read, compact).
* :mod:`keyfold.streaming` -- Structured Streaming runners around
  ``foreachBatch`` and windowed change counts.
* :mod:`keyfold.plans` -- complete jobs composed from the above.
"""

__version__ = "0.1.0"

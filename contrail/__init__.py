"""contrail: aircraft telemetry analytics on Apache Spark.

Raw position snapshots (poll responses) and keyed JSON message frames become a
validated, date-partitioned state history. Batch jobs answer area, time-range,
per-aircraft and traffic questions over that history; Structured Streaming jobs
keep live tables current (flights in the air, phases, regions, airlines, the
fastest aircraft and active emergencies).

Layout:

* ``contrail.schema``     declared schemas and fixed constants
* ``contrail.functions``  column expressions (``Column -> Column``)
* ``contrail.operators``  pure ``DataFrame -> DataFrame`` building blocks
* ``contrail.sources``    batch and stream readers
* ``contrail.sinks``      history, snapshot, upsert, message and JDBC writers
* ``contrail.plans``      jobs over a folder of tables, one per query
* ``contrail.streaming``  continuous jobs built on the same operators
"""

__version__ = "0.1.0"

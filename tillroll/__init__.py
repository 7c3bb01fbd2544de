"""tillroll: retail order analytics on Apache Spark.

Raw customer, order and order-line extracts are cleaned into a Parquet lake,
loaded into warehouse tables, modelled into a star schema guarded by data
checks, and reported on; order events are landed from a topic with
Structured Streaming.  Every transformation is a plain ``DataFrame ->
DataFrame`` function so that batch jobs, streams and ad-hoc queries share
one definition and Catalyst plans them end to end.

Packages:

* ``tillroll.functions`` - column expressions (text, time, numbers).
* ``tillroll.operators`` - table transformations (cleaning, staging, marts,
  reports, data checks, event codecs, data generation).
* ``tillroll.sources``   - readers and writers (CSV, JSON lines, Parquet,
  object-store copies, warehouse catalog tables, message topics).
* ``tillroll.streaming`` - streaming subscription, landing, replay, counts.
* ``tillroll.jobs``      - the batch flow: stage, load, build.
* ``tillroll.plans``     - ready-made queries over a folder of input tables.
"""

__version__ = "0.1.0"

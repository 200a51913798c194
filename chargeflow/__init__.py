"""chargeflow: event-time analytics on charging telemetry, built on Spark DataFrames.

The library turns battery, meter and charger readings, JSON message topics and a
key-value write log into keyed tumbling-window metrics.  Every operator is a
function from DataFrame to DataFrame; keys, time columns and durations are
parameters, so the same code runs on batch tables and, where noted, on
Structured Streaming micro-batches.

Subpackages:

* ``sources``   - declared table schemas, JSON topic folders, arrival-ordered replay.
* ``functions`` - column expressions: epoch-millisecond time, JSON readers.
* ``operators`` - windows, peak labels, meter deltas, co-groups, watermarks, panes.
* ``streaming`` - micro-batch jobs with idempotent, restartable result tables.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

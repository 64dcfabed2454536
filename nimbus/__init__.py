"""nimbus: device telemetry and campaign attribution jobs on Spark.

Sub-packages:

* ``functions`` - column expressions (payload parsing, UUIDs, time helpers, measures).
* ``sources``   - topic folders / Kafka topics and keyed tables.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - named batch jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""tidewatch: security-operations analytics on Spark.

The package turns endpoint and container telemetry, a tenant scope tree, hash
blocklists, threat-intel feeds, reputation verdicts and alert records into
reports and planned changes. Every job is a Spark DataFrame plan:

* ``functions``  - column expressions shared by all jobs (blank tests, hash kinds,
  white-space stripping, time buckets).
* ``sources``    - readers for stored tables, windowed telemetry scans, submitted
  indicator files, saved lookups and landed API pages.
* ``operators``  - DataFrame -> DataFrame building blocks per domain.
* ``sinks``      - CSV reports, run manifests and table snapshots.
* ``plans``      - end-to-end jobs that compose operators, sources and sinks.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]

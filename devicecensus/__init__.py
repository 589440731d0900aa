"""devicecensus: asset-inventory analytics on Spark DataFrames.

The library turns raw school technology inventory exports into equity
reports: how many people share each device at each school, how old the
devices are, and how complete the ship-date records are.  Every step is a
plain function from DataFrame to DataFrame (or Column to Column) so that
Catalyst can prune, push down and pipeline the whole job.

Subpackages:

* ``functions``  column expressions: trimming, rule chains, date parsing,
  null-aware predicates.
* ``sources``    declared schemas, table readers, CSV export rules, and the
  committed-table writer used for restartable jobs.
* ``operators``  relational building blocks: keep-first per key, checked
  broadcast joins, strict means, date medians, connected components.
* ``plans``      the pipelines: source preparation, the device fact, the
  coverage/age/completeness reports, data-quality checks and analyses.
* ``streaming``  Structured Streaming ingestion and upsert jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

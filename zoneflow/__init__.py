"""zoneflow: a dictionary-driven, zone-based data loader built on the Spark DataFrame API.

Raw text tables land in a landing zone, are deduplicated, typed from a data
dictionary, checked against declarative quality rules, cleared of quarantined
rows and changed rows are upserted into current-state ("silver") tables, with
an append-only audit trail of every task.

Subpackages:

* ``functions`` -- column expressions: typing landed text, fingerprints,
  rendering values as text, strftime validation.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: deduplication,
  quality rules and reports, merges, bag differences, audit folds, profiles.
* ``sources`` -- zone storage, landing, CSV and JDBC.
* ``plans`` -- the per-load pipeline and the whole-history jobs built on it.
* ``streaming`` -- Structured Streaming versions of the load.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

"""badgelog: badge-scan attendance analytics on Apache Spark.

The package admits card scans against a worker registry, resolves missing
IN/OUT directions, tracks unknown cards, applies registry change feeds and
produces presence, roster, history and export reports.  Every job is a
function from DataFrames to DataFrames, so it runs the same on a laptop and
on a cluster; batch and Structured Streaming variants share the column
expressions.

Layout:

* ``sources``   -- table readers, request-body decoding, sinks.
* ``functions`` -- column expressions (trimming, status rules, labels, time).
* ``operators`` -- relational building blocks (latest row per card,
  direction resolution, registry commands, alerts, debounce, ...).
* ``plans``     -- the reports and jobs built from the operators.
* ``streaming`` -- the continuous versions of the jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

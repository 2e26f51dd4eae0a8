"""Structured Streaming versions of the jobs.

* Associative results (daily counts, newest row per card, device sets) use
  streaming aggregation state and are published by ``foreachBatch`` as
  versioned tables.
* Order-sensitive per-key results (IN/OUT state per card, the debounce
  state per terminal) use ``applyInPandasWithState``: rows in arrival order
  are decided at once; a row that arrives behind its key's stored position
  is flagged, and ``repair`` recomputes exactly those keys with the batch
  operators, so the final result equals the batch result for any batch
  boundaries.
* Set-based results (the registry, the alert list) are recomputed per
  micro-batch from the accumulated feed and published as a new version.

Every query keeps its offsets and state in a checkpoint folder and its
outputs in idempotent sinks, so it can be stopped and restarted.
"""

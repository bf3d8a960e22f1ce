"""vinlake: a Spark engine that refines raw vehicle invoices through
bronze, silver and gold tables.

Layers: ``functions`` (column expressions), ``sources`` (declared-schema
scans, snapshot store, run log), ``operators`` (quality gates,
latest-per-key, keyed merges, lookups, schema evolution), ``plans``
(the silver, gold and enrichment jobs, the full refresh and reports) and
``streaming`` (continuous variants of the loads).
"""

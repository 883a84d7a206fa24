"""DataFrame-level operators, grouped by the work they do.

* ``cleaning``     - projection, filters, renames, fills, casts, derived columns
* ``relational``   - joins, counts, groupings, orders, top-k, unions, ranks
* ``tables``       - table definition and maintenance
* ``loads``        - window, snapshot and incremental loads; clean-up jobs
* ``transactions`` - deduplicated transaction analytics and enrichment
* ``text``         - tokens, word counts, CSV sums, key/value merges
* ``model``, ``metrics``, ``explore`` - fraud model, evaluation, statistics
"""

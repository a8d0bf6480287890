"""Build history tables from recurring JSON snapshots of a title catalog and audience statistics.

The pipeline has four stages, each a set of Spark jobs: API responses land as dated JSON snapshots,
snapshots are loaded into partitioned lake tables, staged rows are promoted into insert-if-absent
warehouse history tables, and the history tables feed a materialized report.
"""

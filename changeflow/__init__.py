"""changeflow: incremental ingestion and change data capture on Apache Spark.

CSV change extracts land in a directory; an ingestion job appends every line
to an append-only bronze log (with lineage and schema growth), and silver jobs
fold the log's inserts, updates and deletes into a typed current-state table.
Every step is a DataFrame transformation, so Catalyst plans it and the work is
partitioned by key across the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]

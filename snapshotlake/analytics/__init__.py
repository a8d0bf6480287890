"""Read-only analyses and audits of the snapshots and history tables."""

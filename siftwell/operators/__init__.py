"""DataFrame -> DataFrame operators: fused row rules, duplicate detection,
cleaning with a change log, fills, profiles, quality scores, ordering helpers
and the parquet sinks (versioned tables, merges, ledgers)."""

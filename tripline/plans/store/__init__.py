"""Log store maintenance: retention, compaction, export and backfill."""

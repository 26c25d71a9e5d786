"""Sinks: upsert tables, JDBC and key-value upserts, CSV, rolling files, per-partition writers."""

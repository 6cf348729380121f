"""Table access: Parquet tables, CSV exports and staged funnel text."""

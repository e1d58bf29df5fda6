"""Batch plans that write tables: the report, SQL views, result files and archive upkeep."""

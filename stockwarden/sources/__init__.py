"""Data I/O: schema definitions, raw extracts, published tables and tables that support upserts and deletes."""

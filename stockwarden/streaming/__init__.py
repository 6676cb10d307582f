"""Structured Streaming jobs that incrementally update exception tables from the input feeds.

Rows can arrive a month late and must still be counted, so watermarks are opt-in. Results do not
depend on arrival order or batch size.

The `sql` directory has a DuckDB reference query for each job's final table, used by the tests.
"""

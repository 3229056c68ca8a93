"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant is a single SELECT over the staged tables registered as views
under their own names (``load_rows``, ``gen_rows``, ``trans_rows``, ...).
The shared fragments below spell the value and time rules once.
"""

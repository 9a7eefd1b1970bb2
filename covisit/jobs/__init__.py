"""Ready-made jobs over a folder of Parquet tables.

Each job is a function ``(spark, tables_dir, **parameters) -> DataFrame``.
``tables_dir`` holds one ``<name>.parquet`` per table (page_views, view_lines,
pair_lines, served_lists, store_snapshot, lineitem, orders, events, ...).
Parameters default to the daily production settings; jobs that write files
or publish records do so under a fresh folder of the session's checkpoint
directory and return what they read back.
"""

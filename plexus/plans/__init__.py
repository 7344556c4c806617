"""Plans: the named jobs, each a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding one Parquet table per input name
(``friend_lines.parquet``, ``post_feed.parquet``, ...). Jobs that write
intermediate tables or stream checkpoints put them under the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

"""End-to-end jobs over a folder of stored tables.

Each public function takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
file per table (``price_bars.parquet``, ``trade_ticks.parquet``, ...), and returns a
lazy DataFrame.  Jobs that the command line runs for their side effects (writing
panels, reports and curves) also write under the session's checkpoint folder.
"""

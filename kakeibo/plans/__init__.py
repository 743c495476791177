"""Jobs bound to a folder of input tables.

Every public function here takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; nothing is collected. The folder holds one Parquet dataset per
input table (``sheet_rows.parquet``, ``memory_files.parquet``, ...).
"""

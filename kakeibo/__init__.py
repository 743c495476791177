"""kakeibo: household spend analytics on Spark.

Statement workbooks of many accounts are ingested into one typed ledger,
categorized by a learning cascade (exact memory, fuzzy memory, a language
model, reviewer answers and search evidence), summarized per statement and
turned into advice reports. Every job is a function from DataFrames to
DataFrames; the ``plans`` package binds them to table folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

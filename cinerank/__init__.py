"""cinerank: ratings analytics and collaborative filtering on Spark DataFrames.

The library turns raw rating and catalogue text into typed tables, profiles them,
ranks well-supported items, fits and evaluates alternating-least-squares models and
serves per-user top-N recommendations. Every step is a lazy DataFrame plan, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the joins.

Sub-packages
------------
sources    reading and validating raw rating lines, catalogue lines and entered ratings
functions  reusable Column expressions (rating scale, sort keys, hash draws, dates)
operators  relational building blocks: statistics, splits, evaluation, models, top-N
sinks      small stored tables with versioned, restart-safe merges
streaming  Structured Streaming jobs over landing folders of rating files
plans      end-to-end jobs that take a data folder and return a result DataFrame
"""

__all__ = ["sources", "functions", "operators", "sinks", "streaming", "plans"]

"""marketlens: market-signal analytics on Spark.

Turns quote ticks, terminal bar downloads, position snapshots and news search
replies into tables: price bars, technical indicators for every bar of every
series, rule-based entry signals joined point-in-time to quotes, positions and
news verdicts, exit screens over positions, and a news-to-sentiment pipeline.
Every job is a DataFrame (or Structured Streaming) transformation; nothing
talks to a broker.

Sub-packages:

* ``sources``   - readers, cleaners and writers for the stored tables
* ``functions`` - column expressions shared by the jobs (time, prices, labels)
* ``operators`` - reusable DataFrame operators (indicators, as-of joins, scans)
* ``plans``     - the jobs themselves, each ``(spark, folder) -> DataFrame``
* ``streaming`` - the streaming versions of the bar, signal and exit jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""termstats: term and phrase statistics over large collections of social posts, on Spark.

The package is organised as Spark users compose jobs:

* ``functions`` - column expressions (tokeniser, n-grams, hashtag and mention tests,
  lenient term normalisation).
* ``sources`` - reading the post archive, the raw JSON-lines feed and watch-lists;
  parsing the feed into posts with a quarantine of unreadable lines.
* ``operators`` - DataFrame-to-DataFrame steps: term counts, rankings, watch-list
  matching, archive de-duplication, sketches and phrase mining.
* ``sinks`` - CSV and text writers that replace the previous run and read back exactly.
* ``plans`` - end-to-end jobs over a folder of tables, one function per report.
* ``streaming`` - Structured Streaming versions of the ingest and counting jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]

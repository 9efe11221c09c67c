"""reelhouse: a Spark-native warehouse for daily media-engagement statistics.

Raw API answers land as JSON envelopes (bronze), are flattened and typed into
silver, and feed a star schema of a media dimension, a default visitor
dimension and a daily engagement snapshot fact (gold).  Reports, run audits and
data-quality checks are ordinary DataFrame queries over those layers.

Layout:
  functions/  column expressions (parsing, paths, JSON, time stamps)
  sources/    bronze JSON and Parquet scans and sinks, the SQL catalog, HTTP fetch
  operators/  DataFrame -> DataFrame building blocks for each layer and report
  plans/      jobs that read source tables by name and compose the operators
  streaming/  Structured Streaming versions of landing, typing and the fact upsert
"""

from reelhouse.config import Settings

__all__ = ["Settings"]

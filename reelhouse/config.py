"""Job settings and the job clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Session setting that pins the job clock, as ISO-8601 text with an offset.
CLOCK_CONF = "spark.reelhouse.clock"


@dataclass(frozen=True)
class Settings:
    """Names and tags a warehouse run uses.

    clock: the single instant stamped into every audit column of a run
    (processed_at, created_at, updated_at, gold_processed_at).  When None, the
    session setting ``spark.reelhouse.clock`` is used, and failing that the
    wall-clock time captured once when the job starts.
    """

    database: str = "media_warehouse"
    source_system: str = "video_api"
    name_prefix: str = "Media "
    visitor_default_id: str = "unknown_visitor"
    visitor_default_country: str = "unknown"
    clock: datetime | None = None

    def resolve(self, spark: SparkSession) -> "Settings":
        """Return a copy whose clock is fixed, so every table of a run shares it."""
        if self.clock is not None:
            return self
        text = spark.conf.get(CLOCK_CONF, None)
        if text:
            clock = datetime.fromisoformat(text.replace("Z", "+00:00"))
            if clock.tzinfo is None:
                clock = clock.replace(tzinfo=timezone.utc)
        else:
            clock = datetime.now(timezone.utc)
        return Settings(
            database=self.database,
            source_system=self.source_system,
            name_prefix=self.name_prefix,
            visitor_default_id=self.visitor_default_id,
            visitor_default_country=self.visitor_default_country,
            clock=clock,
        )

    def clock_col(self) -> Column:
        """The job clock as a timestamp literal (one value for the whole run)."""
        if self.clock is None:
            raise ValueError("call Settings.resolve(spark) before using the clock")
        return F.lit(self.clock.astimezone(timezone.utc)).cast("timestamp")

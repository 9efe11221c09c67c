"""Bronze records to silver, continuously, as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.config import Settings
from reelhouse.operators.silver import build_silver
from reelhouse.schemas import BRONZE, BRONZE_FILE, SILVER
from reelhouse.sources.bronze import DOCUMENT_FILE, envelope_rows


def bronze_record_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Bronze records kept as Parquet rows (with source_file), read as files arrive."""
    reader = spark.readStream.schema(BRONZE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def bronze_files_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Every bronze file landing anywhere under root, in either layout, as it arrives.

    `data.json` documents are read whole, every other `*.json` file as JSON
    Lines, exactly like the batch scan; the checkpoint of the query that
    consumes this stream remembers which files were done.
    """

    def reader(glob: str, multi_line: bool):
        r = (
            spark.readStream.schema(BRONZE_FILE)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .option("multiLine", str(multi_line).lower())
        )
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r.json(root)

    documents = envelope_rows(reader(DOCUMENT_FILE, True))
    lines = envelope_rows(reader("*.json", False).filter(F.col("_metadata.file_name") != DOCUMENT_FILE))
    return documents.unionByName(lines)


def start_silver_stream(
    bronze: DataFrame, silver_path: str, checkpoint: str, settings: Settings | None = None, once: bool = False
) -> StreamingQuery:
    """Add typed rows to the silver folder; the checkpoint remembers which files were done.

    Each micro-batch replaces a folder of its own, named by its number in the
    checkpoint, so one that is run again after a stop neither loses nor repeats
    a record.  processed_at is the clock of the micro-batch, unless the settings
    or the session pin it.
    """

    def write(batch: DataFrame, number: int) -> None:
        clock = (settings or Settings()).resolve(batch.sparkSession).clock_col()
        build_silver(batch, clock).write.mode("overwrite").parquet(f"{silver_path}/batch={number}")

    writer = bronze.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    return writer.start()


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver rows of all micro-batches."""
    return spark.read.schema(SILVER).option("recursiveFileLookup", "true").parquet(silver_path)

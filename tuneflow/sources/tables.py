"""Loading the recommender's tables and the cleaning rules every job shares.

Tables are Parquet files named ``<name>.parquet`` in one folder.  Reading is
lazy: Catalyst prunes the columns a job uses and pushes its filters into the
scan, so loading a whole table here costs nothing until a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneflow.functions.lists import clean_tags


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def file_status(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path)


def source_version(spark: SparkSession, path: str) -> str:
    """What a stream's checkpoint, or a table merged from ``path``, belongs to.

    A folder gains files and keeps its checkpoint.  A table in a single file can
    only be replaced, which makes it another source: its totals start anew.
    """
    status = file_status(spark, path)
    if status.isDirectory():
        return path
    return f"{path}?{status.getLen()}-{status.getModificationTime()}"


def valid_listens(listens: DataFrame) -> DataFrame:
    """Listen rows that can be used: song_id and play_count are both present.

    Zero counts stay, and repeated rows stay separate rows.
    """
    return (listens
            .where(F.col("song_id").isNotNull() & F.col("play_count").isNotNull())
            .select("user_id", "song_id", "play_count"))


def distinct_targets(target_users: DataFrame) -> DataFrame:
    """Target listeners, once each, compared byte for byte: ``target_id``."""
    return target_users.select(F.col("user_id").alias("target_id")).distinct()


def cleaned_track_tags(track_tags: DataFrame) -> DataFrame:
    """Track tag rows with null elements removed and null lists read as empty."""
    return track_tags.select("track_id", clean_tags("tags").alias("tags"))


def track_song_map(track_songs: DataFrame) -> DataFrame:
    """Track to song mappings that name a song."""
    return track_songs.where(F.col("song_id").isNotNull()).select("track_id", "song_id")


def load_listening(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four inputs of the recommender, by name."""
    return {name: read_table(spark, folder, name)
            for name in ("listens", "target_users", "track_tags", "track_songs")}

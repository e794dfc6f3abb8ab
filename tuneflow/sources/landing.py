"""Parsers for raw landing lines: ``(file_name, line_no, line, loaded_at)``.

Text files land in a folder and are loaded line by line; a file's role (what it
holds) is the text of its name before the first ``_``.  A file may be loaded
again later; then each line's latest load is the one that counts.

Every parser follows the same cleaning rules: drop one trailing carriage return,
skip lines that are then empty, drop one leading tab or leading four-space
separator, split on exactly four spaces and drop trailing empty fields.  Lines
that fail validation are kept aside in a quarantine relation with their file
name, line number and original text, so they can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.functions.text import (
    FIELD_SEP,
    drop_leading_marker,
    drop_leading_tab,
    drop_trailing_cr,
    field,
    file_role,
    nominal_date,
    split_fields,
    strict_long,
)
from tuneflow.operators.ordering import with_running_totals
from tuneflow.sources.textio import read_numbered_lines

KEY = ["file_name", "line_no"]


def has_role(role: str) -> Column:
    """True for file names whose role is ``role``.

    Written as a prefix test so the filter reaches the Parquet scan.
    """
    name = F.col("file_name")
    return (name == role) | name.startswith(role + "_")


def label_lines_by_role(lines: DataFrame) -> DataFrame:
    """Every row with its role: ``(file_name, line_no, loaded_at, role, line)``."""
    return lines.select("file_name", "line_no", "loaded_at",
                        file_role("file_name").alias("role"), "line")


def latest_line_versions(lines: DataFrame) -> DataFrame:
    """For each (file_name, line_no), the row of its latest load.

    A partial aggregate keeps one candidate per key in each map task, so files
    loaded twice cost one extra row per line, not a sort of all versions.
    """
    latest = F.max_by(F.struct("line", "loaded_at"), "loaded_at")
    return (lines.groupBy(*KEY).agg(latest.alias("v"))
            .select(*KEY, "v.line", "v.loaded_at"))


def role_lines(lines: DataFrame, role: str) -> DataFrame:
    """The latest version of every line of the files with ``role``."""
    return latest_line_versions(lines.where(has_role(role)))


def _prepared(lines: DataFrame) -> DataFrame:
    """Add ``empty`` (nothing left after dropping the carriage return) and ``f``,
    the fields after dropping one leading tab or separator."""
    body = drop_trailing_cr("line")
    return (lines.withColumn("empty", body == "")
            .withColumn("f", split_fields(drop_leading_marker(body, FIELD_SEP), FIELD_SEP)))


def parse_play_fields(lines: DataFrame) -> DataFrame:
    """Parse play lines as they come: ``KEY, line, loaded_at, user_id, song_id,
    play_count, valid, empty``.

    A valid line has exactly three fields, two non-empty ids and an integer count
    (optional sign, ASCII digits, padding spaces, 64-bit range).  Ids keep every
    other character, quotes included.  Works on a stream as well as a table.
    """
    count = strict_long(field("f", 2))
    valid = (~F.col("empty") & (F.size("f") == 3) & (field("f", 0) != "")
             & (field("f", 1) != "") & count.isNotNull())
    return (_prepared(lines)
            .select(*KEY, "line", "loaded_at",
                    field("f", 0).alias("user_id"), field("f", 1).alias("song_id"),
                    count.alias("play_count"), valid.alias("valid"), "empty"))


def parsed_play_lines(lines: DataFrame) -> DataFrame:
    """Latest version of every non-empty play line with its parse."""
    return parse_play_fields(role_lines(lines, "plays")).where(~F.col("empty"))


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """Valid play lines as ``(file_name, line_no, user_id, song_id, play_count)``."""
    return (parsed_play_lines(lines).where("valid")
            .select(*KEY, "user_id", "song_id", "play_count"))


def quarantine_play_lines(lines: DataFrame) -> DataFrame:
    """Non-empty play lines that fail parsing, with their original text."""
    return parsed_play_lines(lines).where(~F.col("valid")).select(*KEY, "line")


def parsed_track_tag_lines(lines: DataFrame) -> DataFrame:
    """Latest tag lines: the track id (first field, must be non-empty) and the rest."""
    valid = (F.size("f") >= 1) & (field("f", 0) != "")
    tags = F.slice("f", 2, F.greatest(F.size("f") - 1, F.lit(0)))
    return (_prepared(role_lines(lines, "tracktags")).where(~F.col("empty"))
            .select(*KEY, "line", field("f", 0).alias("track_id"), tags.alias("tags"),
                    valid.alias("valid")))


def parse_track_tag_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, track_id, tags)``; inner empty fields stay empty tags."""
    return parsed_track_tag_lines(lines).where("valid").select(*KEY, "track_id", "tags")


def quarantine_track_tag_lines(lines: DataFrame) -> DataFrame:
    """Non-empty tag lines without a track id."""
    return parsed_track_tag_lines(lines).where(~F.col("valid")).select(*KEY, "line")


def parsed_track_map_lines(lines: DataFrame) -> DataFrame:
    """Latest map lines: valid with exactly two non-empty fields."""
    valid = (F.size("f") == 2) & (field("f", 0) != "") & (field("f", 1) != "")
    return (_prepared(role_lines(lines, "trackmap")).where(~F.col("empty"))
            .select(*KEY, "line", field("f", 0).alias("track_id"),
                    field("f", 1).alias("song_id"), valid.alias("valid")))


def parse_track_map_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, track_id, song_id)`` of the valid map lines."""
    return parsed_track_map_lines(lines).where("valid").select(*KEY, "track_id", "song_id")


def quarantine_track_map_lines(lines: DataFrame) -> DataFrame:
    """Non-empty map lines without exactly two non-empty fields."""
    return parsed_track_map_lines(lines).where(~F.col("valid")).select(*KEY, "line")


def parse_target_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, user_id)`` of the target lists.

    One trailing carriage return and one leading tab are dropped and empty
    lines skipped; the id is the text before the first separator.
    """
    body = drop_leading_tab(drop_trailing_cr("line"))
    latest = role_lines(lines, "targets")
    return (latest.select(*KEY, body.alias("body")).where(F.col("body") != "")
            .select(*KEY, F.substring_index("body", FIELD_SEP, 1).alias("user_id")))


def file_dates(lines: DataFrame) -> DataFrame:
    """Rows with ``role`` and ``file_date`` (the YYYYMMDD after the role, or null)."""
    return lines.select(file_role("file_name").alias("role"),
                        nominal_date("file_name").alias("file_date"), "loaded_at")


def lines_per_file_date(lines: DataFrame) -> DataFrame:
    """Per (file_date, role): lines landed, reloads included, and the last load time."""
    return (file_dates(lines).groupBy("file_date", "role")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.max("loaded_at").alias("last_loaded_at")))


def role_line_counts(lines: DataFrame) -> DataFrame:
    """Per role: distinct files and all rows, reloads and empty lines included."""
    return (lines.groupBy(file_role("file_name").alias("role"))
            .agg(F.countDistinct("file_name").alias("n_files"),
                 F.count(F.lit(1)).alias("n_lines")))


def play_updates(lines: DataFrame) -> DataFrame:
    """Valid play lines with what orders them, as ``upsert_play_counts`` takes them."""
    return parsed_play_lines(lines).where("valid").select(
        "user_id", "song_id", "play_count", "loaded_at", *KEY)


def latest_play_file(lines: DataFrame) -> str | None:
    """The name of the file with valid play lines that was loaded last, ties to the greater name."""
    files = parse_play_lines(lines).select("file_name").distinct()
    last = (lines.join(files, "file_name", "left_semi").groupBy("file_name")
            .agg(F.max("loaded_at").alias("loaded_at"))
            .agg(F.max(F.struct("loaded_at", "file_name")).alias("last")).first())
    return last["last"] and last["last"]["file_name"]


def upsert_play_counts(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge update rows into a play table, one current count per (user, song).

    ``base`` is ``(user_id, song_id, play_count)``; ``updates`` adds
    ``loaded_at``, ``file_name`` and ``line_no``.  An updated pair takes the count
    of its latest update (ties to the greater file name, then line number); any
    other pair keeps its largest base count.  Merging the same updates again
    gives the same table.
    """
    keys = ["user_id", "song_id"]
    current = base.groupBy(*keys).agg(F.max("play_count").alias("base_count"))
    newest = updates.groupBy(*keys).agg(
        F.max_by("play_count", F.struct("loaded_at", "file_name", "line_no"))
        .alias("new_count"))
    return (current.join(newest, keys, "full")
            .select(*keys, F.coalesce("new_count", "base_count").alias("play_count")))


def read_landing_files(spark, paths, loaded_at=None) -> DataFrame:
    """Raw text files of a landing folder as ``(file_name, line_no, line, loaded_at)``.

    Line numbers are exact, also of files that several tasks read in pieces.  Only
    LF ends a line; carriage returns stay for the parsers to handle.  The file
    name is a ``file_name=`` folder of the path when there is one (as
    ``write_landing_files`` writes), else the file's own name.  ``loaded_at``
    defaults to the file's modification time.
    """
    lines = read_numbered_lines(spark, paths)
    name = F.col("file_name") if "file_name" in lines.columns else F.col("file.file_name")
    load_time = (F.col("file.file_modification_time") if loaded_at is None
                 else F.lit(loaded_at).cast("timestamp"))
    return lines.select(name.alias("file_name"), "line_no", F.col("value").alias("line"),
                        load_time.alias("loaded_at"))


def write_landing_files(lines: DataFrame, path: str) -> None:
    """Write the latest version of each loaded file back out as text, one folder per file.

    Lines are written in line-number order under ``path/file_name=<name>/``;
    the folder must not exist yet.
    """
    latest = latest_line_versions(lines)
    (latest.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode("errorifexists")
     .partitionBy("file_name").text(path, lineSep="\n"))


PARSED_ROLES = ("plays", "tracktags", "trackmap", "targets")


def line_quality(lines: DataFrame) -> DataFrame:
    """Per landing file of a parsed role: latest lines, empty, valid and quarantined.

    ``(file_name, role, n_lines, n_empty, n_valid, n_quarantined)``; the counts
    follow each role's parser, so a file's quarantined lines are exactly the
    ones its quarantine table holds.
    """
    wanted = has_role(PARSED_ROLES[0])
    for role in PARSED_ROLES[1:]:
        wanted = wanted | has_role(role)
    latest = _prepared(latest_line_versions(lines.where(wanted)))
    role = file_role("file_name")
    play_ok = ((F.size("f") == 3) & (field("f", 0) != "") & (field("f", 1) != "")
               & strict_long(field("f", 2)).isNotNull())
    target_body = drop_leading_tab(drop_trailing_cr("line"))
    empty = F.when(role == "targets", target_body == "").otherwise(F.col("empty"))
    valid = (F.when(role == "plays", play_ok)
             .when(role == "tracktags", (F.size("f") >= 1) & (field("f", 0) != ""))
             .when(role == "trackmap", (F.size("f") == 2) & (field("f", 0) != "")
                   & (field("f", 1) != ""))
             .otherwise(F.lit(True)))
    flags = latest.select("file_name", role.alias("role"), empty.alias("e"),
                          (~empty & valid).alias("v"), (~empty & ~valid).alias("q"))
    def as_count(c: str) -> Column:
        return F.sum(F.col(c).cast("bigint"))

    return (flags.groupBy("file_name", "role")
            .agg(F.count(F.lit(1)).alias("n_lines"), as_count("e").alias("n_empty"),
                 as_count("v").alias("n_valid"), as_count("q").alias("n_quarantined")))


def write_archives(lines: DataFrame, path: str) -> None:
    """The latest version of every line, packed into one text archive per role under ``path``.

    ``path/text/role=<role>/`` has the lines of all files with that role, by file
    name and line number, and ``path/index`` says for each ``archive_line_no`` where
    the line came from.  Lines that contain a line feed go to ``path/quarantine``
    and take no number.
    """
    latest = latest_line_versions(lines).select(file_role("file_name").alias("role"), *KEY, "line")
    broken = F.col("line").contains("\n")
    latest.where(broken).write.parquet(f"{path}/quarantine")
    numbered = with_running_totals(latest.where(~broken), [F.col(c) for c in KEY],
                                   {"archive_line_no": F.lit(1).cast("long")}, "role")
    numbered.select("role", "archive_line_no", *KEY).write.parquet(f"{path}/index")
    order = ["role", "archive_line_no"]
    (numbered.repartitionByRange(*order).sortWithinPartitions(*order).select("role", "line")
     .write.partitionBy("role").text(f"{path}/text", lineSep="\n"))


def read_archives(spark, path: str) -> DataFrame:
    """``(role, archive_line_no, file_name, line_no, line)`` of the archives under ``path``."""
    text = read_numbered_lines(spark, f"{path}/text", through="role", schema="value string, role string")
    index = spark.read.parquet(f"{path}/index")
    return (text.select("role", F.col("line_no").alias("archive_line_no"), F.col("value").alias("line"))
            .join(index, ["role", "archive_line_no"])
            .select("role", "archive_line_no", *KEY, "line"))

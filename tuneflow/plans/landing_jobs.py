"""Named jobs over the raw landing lines (``export_lines``).

Each job takes ``(spark, folder)``.  The ``*_SQL`` constants state the same
results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneflow.functions.text import FIELD_SEP
from tuneflow.keyed_table import merge_rows
from tuneflow.operators.aggregations import distinct_rows, token_counts
from tuneflow.operators.joins import remap_ids
from tuneflow.plans import recommend as rec
from tuneflow.plans.recommender_jobs import TOP_RECOMMENDATIONS_SQL
from tuneflow.publishing import publish
from tuneflow.session import new_run_dir, table_store
from tuneflow.sources import landing
from tuneflow.sources.tables import read_table, source_version, table_path, valid_listens
from tuneflow.sources.textio import fits_line, read_plays_strictly


def _latest(role: str, prefix: str = "") -> str:
    """CTE ``{prefix}latest``: the latest load of each line of the files with ``role``."""
    return f"""{prefix}latest AS (
  SELECT file_name, line_no, arg_max(line, loaded_at) AS line, max(loaded_at) AS loaded_at
  FROM export_lines WHERE split_part(file_name, '_', 1) = '{role}'
  GROUP BY file_name, line_no)"""


def _fields(prefix: str = "") -> str:
    """CTE ``{prefix}fields``: non-empty lines of ``{prefix}latest`` split into ``f``."""
    return f"""{prefix}prep AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                 ELSE line END AS body
  FROM {prefix}latest),
{prefix}split AS (
  SELECT *, string_split(CASE WHEN starts_with(body, chr(9)) THEN substr(body, 2)
                              WHEN starts_with(body, '    ') THEN substr(body, 5)
                              ELSE body END, '    ') AS raw
  FROM {prefix}prep WHERE body <> ''),
{prefix}fields AS (
  SELECT *, CASE WHEN list_position(list_reverse(list_transform(raw, lambda x: x <> '')), true)
                      IS NULL THEN CAST([] AS VARCHAR[])
                 ELSE raw[1:len(raw) - list_position(list_reverse(
                          list_transform(raw, lambda x: x <> '')), true) + 1] END AS f
  FROM {prefix}split)"""


def _role_fields(role: str, prefix: str = "") -> str:
    return _latest(role, prefix) + ",\n" + _fields(prefix)


_VALID_PLAY = """len(f) = 3 AND f[1] <> '' AND f[2] <> ''
          AND regexp_full_match(f[3], ' *[+-]?[0-9]+ *')
          AND TRY_CAST(trim(f[3]) AS BIGINT) IS NOT NULL"""


def _targets(prefix: str = "") -> str:
    """CTE ``{prefix}targets``: (file_name, line_no, user_id) of the target lists."""
    return _latest("targets", prefix) + f""",
{prefix}target_body AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS b
  FROM {prefix}latest),
{prefix}targets AS (
  SELECT file_name, line_no, split_part(b, '    ', 1) AS user_id FROM (
    SELECT file_name, line_no,
           CASE WHEN starts_with(b, chr(9)) THEN substr(b, 2) ELSE b END AS b
    FROM {prefix}target_body)
  WHERE b <> '')"""


_PLAYS = "WITH " + _role_fields("plays") + f""",
plays AS (
  SELECT file_name, line_no, line, loaded_at, f[1] AS user_id, f[2] AS song_id,
         TRY_CAST(trim(f[3]) AS BIGINT) AS play_count,
         ({_VALID_PLAY}) AS valid
  FROM fields)
"""

LATEST_LINE_VERSIONS_SQL = """
SELECT file_name, line_no, arg_max(line, loaded_at) AS line, max(loaded_at) AS loaded_at
FROM export_lines GROUP BY file_name, line_no"""

LABEL_LINES_BY_ROLE_SQL = """
SELECT file_name, line_no, loaded_at, split_part(file_name, '_', 1) AS role, line
FROM export_lines"""

FILE_ROLE_LINE_COUNTS_SQL = """
SELECT split_part(file_name, '_', 1) AS role, count(DISTINCT file_name) AS n_files,
       count(*) AS n_lines
FROM export_lines GROUP BY 1"""

LINES_PER_FILE_DATE_SQL = """
SELECT CASE WHEN regexp_matches(file_name, '^[^_]*_[0-9]{8}')
            THEN CAST(try_strptime(substr(split_part(file_name, '_', 2), 1, 8), '%Y%m%d')
                      AS DATE) END AS file_date,
       split_part(file_name, '_', 1) AS role, count(*) AS n_lines,
       max(loaded_at) AS last_loaded_at
FROM export_lines GROUP BY 1, 2"""

PARSE_PLAY_LINES_SQL = _PLAYS + """
SELECT file_name, line_no, user_id, song_id, play_count FROM plays WHERE valid"""

QUARANTINE_BAD_PLAY_LINES_SQL = _PLAYS + """
SELECT file_name, line_no, line FROM plays WHERE NOT valid"""

PARSE_TRACK_TAG_LINES_SQL = "WITH " + _role_fields("tracktags") + """
SELECT file_name, line_no, f[1] AS track_id, f[2:] AS tags
FROM fields WHERE len(f) >= 1 AND f[1] <> ''"""

PARSE_TRACK_MAP_LINES_SQL = "WITH " + _role_fields("trackmap") + """
SELECT file_name, line_no, f[1] AS track_id, f[2] AS song_id
FROM fields WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> ''"""

PARSE_TARGET_LINES_SQL = "WITH " + _targets() + """
SELECT file_name, line_no, user_id FROM targets"""

LINE_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS token FROM export_lines)
WHERE token <> '' GROUP BY token"""

DOCUMENT_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS token
  FROM documents WHERE text IS NOT NULL)
WHERE token <> '' GROUP BY token"""

DISTINCT_LINE_TEXTS_SQL = "SELECT DISTINCT line FROM export_lines"

UNION_LISTEN_SOURCES_SQL = _PLAYS + """
SELECT user_id, song_id, play_count FROM listens
WHERE song_id IS NOT NULL AND play_count IS NOT NULL
UNION ALL
SELECT user_id, song_id, play_count FROM plays WHERE valid"""

UPSERT_PLAY_COUNTS_FROM_LINES_SQL = _PLAYS + """,
base AS (
  SELECT user_id, song_id, max(play_count) AS base_count FROM listens
  WHERE song_id IS NOT NULL AND play_count IS NOT NULL GROUP BY 1, 2),
upd AS (
  SELECT user_id, song_id,
         arg_max(play_count, (loaded_at, file_name, line_no)) AS new_count
  FROM plays WHERE valid GROUP BY 1, 2)
SELECT coalesce(b.user_id, u.user_id) AS user_id, coalesce(b.song_id, u.song_id) AS song_id,
       coalesce(u.new_count, b.base_count) AS play_count
FROM base b FULL OUTER JOIN upd u ON b.user_id = u.user_id AND b.song_id = u.song_id"""


def _from_export_lines(recommender_sql: str) -> str:
    """Run recommender SQL over the relations parsed from the landing lines."""
    parsed = [
        _role_fields("plays", "p_"),
        _role_fields("tracktags", "t_"),
        _role_fields("trackmap", "m_"),
        _targets("g_"),
        f"""listens AS (
  SELECT f[1] AS user_id, f[2] AS song_id, TRY_CAST(trim(f[3]) AS BIGINT) AS play_count
  FROM p_fields WHERE {_VALID_PLAY})""",
        """track_tags AS (
  SELECT f[1] AS track_id, f[2:] AS tags FROM t_fields WHERE len(f) >= 1 AND f[1] <> '')""",
        """track_songs AS (
  SELECT f[1] AS track_id, f[2] AS song_id FROM m_fields
  WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> '')""",
        "target_users AS (SELECT user_id FROM g_targets)",
    ]
    return "WITH " + ",\n".join(parsed) + ",\n" + recommender_sql[len("WITH "):]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def latest_line_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded more than once collapsed to each line's latest load."""
    return landing.latest_line_versions(_lines(spark, folder))


def label_lines_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded line tagged with the role its file name gives."""
    return landing.label_lines_by_role(_lines(spark, folder))


def file_role_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file role: distinct files and lines landed."""
    return landing.role_line_counts(_lines(spark, folder))


def parse_play_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid play lines as typed rows; invalid ones are written to a quarantine table."""
    lines = _lines(spark, folder)
    run = new_run_dir(spark, "parse_play_lines")
    parsed = landing.parsed_play_lines(lines)
    parsed.write.parquet(f"{run}/parsed_lines")
    stored = spark.read.parquet(f"{run}/parsed_lines")
    stored.where(~F.col("valid")).select(*landing.KEY, "line").write.parquet(f"{run}/quarantine")
    (stored.where("valid").select(*landing.KEY, "user_id", "song_id", "play_count")
     .write.parquet(f"{run}/plays"))
    return spark.read.parquet(f"{run}/plays")


def quarantine_bad_play_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Play lines that fail parsing, with their original text."""
    return landing.quarantine_play_lines(_lines(spark, folder))


def parse_track_tag_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tag lines read into track tag lists."""
    return landing.parse_track_tag_lines(_lines(spark, folder))


def parse_track_map_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid track-to-song lines; malformed ones are written to a quarantine table."""
    lines = _lines(spark, folder)
    run = new_run_dir(spark, "parse_track_map_lines")
    landing.quarantine_track_map_lines(lines).write.parquet(f"{run}/quarantine")
    return landing.parse_track_map_lines(lines)


def parse_target_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The target listener lists."""
    return landing.parse_target_lines(_lines(spark, folder))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over every loaded line."""
    return token_counts(_lines(spark, folder), "line")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over the text of every document."""
    return token_counts(read_table(spark, folder, "documents"), "text")


def distinct_line_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct line texts, also written as text lines in byte order."""
    run = new_run_dir(spark, "distinct_line_texts")
    distinct_rows(_lines(spark, folder).select("line")).write.parquet(f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    lines.orderBy("line").write.text(f"{run}/lines_text", lineSep="\n")
    return lines


def union_listen_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Valid listens and parsed play lines as one bag of play rows."""
    listens = valid_listens(read_table(spark, folder, "listens"))
    parsed = landing.parse_play_lines(_lines(spark, folder))
    return listens.unionByName(parsed.select("user_id", "song_id", "play_count"))


def upsert_play_counts_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed play lines merged into the stored play table ``merged_plays`` of the folder.

    Each run builds on the table that the last one left and rewrites only the groups
    of listeners for whom a count changes.  A pair without landed line has its largest
    count of the play table.  When a line is loaded again for another pair, the count
    it gave before stays, as a merge takes nothing back.
    """
    source = "|".join(source_version(spark, table_path(folder, name))
                      for name in ("listens", "export_lines"))
    updates = landing.play_updates(_lines(spark, folder))
    base = valid_listens(read_table(spark, folder, "listens"))
    rows = updates.unionByName(base, allowMissingColumns=True)
    merged = merge_rows(rows, "merged_plays", source, ["user_id", "song_id"],
                        ["loaded_at", *landing.KEY], group_by=["user_id"])
    return (rows.limit(0) if merged is None else merged).select("user_id", "song_id", "play_count")


def recommend_from_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole recommender from raw landing lines.

    Each role is parsed from its files, invalid lines go to quarantine tables,
    the parsed tables are written to the run folder and the recommender runs on
    what was written.
    """
    lines = _lines(spark, folder)
    run = new_run_dir(spark, "recommend_from_export_files")
    plays = landing.parsed_play_lines(lines)
    tags = landing.parsed_track_tag_lines(lines)
    maps = landing.parsed_track_map_lines(lines)
    for name, parsed in (("plays", plays), ("track_tags", tags), ("track_songs", maps)):
        parsed.write.parquet(f"{run}/parsed_{name}")
        stored = spark.read.parquet(f"{run}/parsed_{name}")
        stored.where(~F.col("valid")).select(*landing.KEY, "line").write.parquet(
            f"{run}/quarantine_{name}")
        stored.where("valid").drop("valid", "line").write.parquet(f"{run}/{name}")
    landing.parse_target_lines(lines).write.parquet(f"{run}/target_users")

    listens = spark.read.parquet(f"{run}/plays").select("user_id", "song_id", "play_count")
    targets = (spark.read.parquet(f"{run}/target_users")
               .select(F.col("user_id").alias("target_id")).distinct())
    song_tags = remap_ids(spark.read.parquet(f"{run}/track_tags"),
                          spark.read.parquet(f"{run}/track_songs"))
    store = table_store(spark, run)
    stages = rec.recommendation_stages(listens, targets, store("song_tags", song_tags),
                                       store=store)
    return stages["recommendations"]




RECOMMEND_FROM_EXPORT_FILES_SQL = _from_export_lines(TOP_RECOMMENDATIONS_SQL)


LANDING_QUALITY_PER_FILE_SQL = f"""
WITH latest AS (
  SELECT file_name, line_no, arg_max(line, loaded_at) AS line FROM export_lines
  WHERE split_part(file_name, '_', 1) IN ('plays', 'tracktags', 'trackmap', 'targets')
  GROUP BY file_name, line_no),
prep AS (
  SELECT file_name, split_part(file_name, '_', 1) AS role,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
              ELSE line END AS body
  FROM latest),
split AS (
  SELECT *, string_split(CASE WHEN starts_with(body, chr(9)) THEN substr(body, 2)
                              WHEN starts_with(body, '    ') THEN substr(body, 5)
                              ELSE body END, '    ') AS raw
  FROM prep),
fields AS (
  SELECT *, CASE WHEN list_position(list_reverse(list_transform(raw, lambda x: x <> '')), true)
                      IS NULL THEN CAST([] AS VARCHAR[])
                 ELSE raw[1:len(raw) - list_position(list_reverse(
                          list_transform(raw, lambda x: x <> '')), true) + 1] END AS f
  FROM split),
flags AS (
  SELECT file_name, role,
         CASE WHEN role = 'targets'
              THEN (CASE WHEN starts_with(body, chr(9)) THEN substr(body, 2) ELSE body END) = ''
              ELSE body = '' END AS e,
         coalesce(CASE role
           WHEN 'plays' THEN {_VALID_PLAY}
           WHEN 'tracktags' THEN len(f) >= 1 AND f[1] <> ''
           WHEN 'trackmap' THEN len(f) = 2 AND f[1] <> '' AND f[2] <> ''
           ELSE TRUE END, FALSE) AS v
  FROM fields)
SELECT file_name, role, count(*) AS n_lines,
       CAST(sum(CASE WHEN e THEN 1 ELSE 0 END) AS BIGINT) AS n_empty,
       CAST(sum(CASE WHEN NOT e AND v THEN 1 ELSE 0 END) AS BIGINT) AS n_valid,
       CAST(sum(CASE WHEN NOT e AND NOT v THEN 1 ELSE 0 END) AS BIGINT) AS n_quarantined
FROM flags GROUP BY file_name, role"""


def landing_quality_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file of a parsed role: latest lines, empty, valid and quarantined."""
    return landing.line_quality(_lines(spark, folder))


COMPACT_LANDING_FILES_SQL = """
SELECT split_part(file_name, '_', 1) AS role,
       row_number() OVER (PARTITION BY split_part(file_name, '_', 1) ORDER BY file_name, line_no)
         AS archive_line_no, file_name, line_no, line
FROM (SELECT file_name, line_no, arg_max(line, loaded_at) AS line FROM export_lines GROUP BY 1, 2)
WHERE NOT contains(line, chr(10))"""


def compact_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing files packed into one text archive per role, as read back from the archives."""
    path = f"{new_run_dir(spark, 'compact_landing_files')}/archives"
    landing.write_archives(_lines(spark, folder), path)
    return landing.read_archives(spark, path)


EXCHANGE_PLAY_FILES_SQL = """
SELECT user_id, song_id, play_count FROM listens
WHERE song_id IS NOT NULL AND play_count IS NOT NULL
  AND NOT regexp_matches(user_id, ' $|    |\\n|\\r') AND NOT regexp_matches(song_id, ' $|    |\\n|\\r')"""


def exchange_play_files(spark: SparkSession, folder: str) -> DataFrame:
    """The play table exported as text lines for other tools, as loaded back from them.

    Rows that a line can't hold are written to a table beside the export.  The
    export becomes the current ``play_files`` only after a strict reader has found
    the same rows in it.
    """
    plays = valid_listens(read_table(spark, folder, "listens"))
    run = new_run_dir(spark, "exchange_play_files")
    fits = fits_line(["user_id", "song_id"])
    plays.where(~fits).write.parquet(f"{run}/set_aside")
    plays.where(fits).select(F.concat_ws(FIELD_SEP, "user_id", "song_id", F.col("play_count").cast(
        "string"))).write.text(f"{run}/lines", lineSep="\n")
    loaded = read_plays_strictly(spark, f"{run}/lines")

    def content(rows: DataFrame) -> tuple:
        row = F.xxhash64("user_id", "song_id", "play_count")
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first())

    if content(loaded) != content(plays.where(fits)):
        raise ValueError(f"the play lines in {run}/lines do not hold the exported rows")
    publish(spark, "play_files", folder, f"{run}/lines")
    return loaded

"""Named profiling and data-quality jobs over the listening and tag tables.

Each job takes ``(spark, folder)``.  The ``*_SQL`` constants state the same
results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneflow.functions.lists import clean_tags, head
from tuneflow.operators import profiling as prof
from tuneflow.operators.aggregations import user_tag_counts
from tuneflow.operators.identities import settled_plays
from tuneflow.operators.joins import remap_ids
from tuneflow.operators.ranking import top_k
from tuneflow.plans import recommend as rec
from tuneflow.publishing import publish
from tuneflow.session import new_run_dir
from tuneflow.sources.tables import distinct_targets, read_table, valid_listens

_VALID = """WITH valid AS (
  SELECT user_id, song_id, play_count FROM listens
  WHERE song_id IS NOT NULL AND play_count IS NOT NULL)
"""
_SONG_TAGS = """WITH song_tags AS (
  SELECT m.song_id, t.tags
  FROM (SELECT track_id, list_filter(tags, lambda x: x IS NOT NULL) AS tags FROM track_tags) t
  JOIN track_songs m ON m.track_id = t.track_id
  WHERE m.song_id IS NOT NULL AND len(t.tags) > 0)
"""

DROP_UNTAGGED_TRACKS_SQL = """
SELECT track_id, tags FROM (
  SELECT track_id, list_filter(tags, lambda x: x IS NOT NULL) AS tags FROM track_tags)
WHERE len(tags) > 0"""

EXPLODE_SONG_TAGS_SQL = _SONG_TAGS + """
SELECT song_id, CAST(generate_subscripts(tags, 1) AS BIGINT) AS pos, unnest(tags) AS tag
FROM song_tags"""

FIRST_TAGS_PER_TRACK_SQL = """
SELECT track_id, tags[1:5] AS tags FROM (
  SELECT track_id, list_filter(tags, lambda x: x IS NOT NULL) AS tags FROM track_tags)
WHERE len(tags) > 0"""

TAG_LIST_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(coalesce(len(list_filter(tags, lambda x: x IS NOT NULL)), 0) AS BIGINT) AS n_tags,
       count(*) AS n_rows
FROM track_tags GROUP BY 1"""

GLOBAL_TOP_LISTENERS_SQL = _VALID + """
SELECT user_id, total_plays, CAST(rank AS BIGINT) AS rank FROM (
  SELECT user_id, CAST(sum(play_count) AS BIGINT) AS total_plays,
         row_number() OVER (ORDER BY sum(play_count) DESC, user_id DESC) AS rank
  FROM valid GROUP BY user_id)
WHERE rank <= 100"""

LISTENER_TOP_SONGS_SQL = _VALID + """
SELECT user_id, song_id, play_count, CAST(rank AS BIGINT) AS rank FROM (
  SELECT user_id, song_id, play_count,
         row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, song_id DESC) AS rank
  FROM valid)
WHERE rank <= 5"""

SONG_POPULARITY_SQL = _VALID + """
SELECT song_id, count(DISTINCT user_id) AS n_listeners,
       CAST(sum(play_count) AS BIGINT) AS total_plays
FROM valid GROUP BY song_id"""

TOP_SONGS_BY_LISTENERS_SQL = _VALID + """
SELECT song_id, n_listeners, CAST(rank AS BIGINT) AS rank FROM (
  SELECT song_id, count(DISTINCT user_id) AS n_listeners,
         row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, song_id DESC) AS rank
  FROM valid GROUP BY song_id)
WHERE rank <= 100"""

TAG_FREQUENCIES_SQL = _SONG_TAGS + """
SELECT tag, count(*) AS n FROM (SELECT unnest(tags) AS tag FROM song_tags) GROUP BY tag"""

LISTENER_TOP_TAGS_SQL = _SONG_TAGS + """,
valid AS (SELECT user_id, song_id FROM listens
          WHERE song_id IS NOT NULL AND play_count IS NOT NULL),
utc AS (
  SELECT user_id, tag, count(*) AS tag_count FROM (
    SELECT v.user_id, unnest(st.tags) AS tag
    FROM valid v JOIN song_tags st ON st.song_id = v.song_id)
  GROUP BY user_id, tag)
SELECT user_id, tag, tag_count, CAST(rank AS BIGINT) AS rank FROM (
  SELECT user_id, tag, tag_count,
         row_number() OVER (PARTITION BY user_id ORDER BY tag_count DESC, tag DESC) AS rank
  FROM utc)
WHERE rank <= 10"""

OVERLAP_DISTRIBUTION_SQL = _VALID + """,
targets AS (SELECT DISTINCT user_id AS target_id FROM target_users),
seeds AS (
  SELECT * FROM (
    SELECT t.target_id, v.song_id,
           row_number() OVER (PARTITION BY t.target_id
                              ORDER BY v.play_count DESC, v.song_id DESC) AS rank
    FROM targets t JOIN valid v ON v.user_id = t.target_id)
  WHERE rank <= 20),
overlap AS (
  SELECT s.target_id, v.user_id, count(*) AS overlap
  FROM seeds s JOIN valid v ON v.song_id = s.song_id GROUP BY 1, 2)
SELECT target_id, overlap, count(*) AS n_users FROM overlap GROUP BY 1, 2"""

CONFLICTING_LISTEN_COUNTS_SQL = _VALID + """
SELECT user_id, song_id, count(*) AS n_rows, min(play_count) AS min_count,
       max(play_count) AS max_count
FROM valid GROUP BY user_id, song_id HAVING count(DISTINCT play_count) >= 2"""

DUPLICATE_LISTEN_ROWS_SQL = """
SELECT user_id, song_id, play_count, count(*) AS copies
FROM listens GROUP BY user_id, song_id, play_count HAVING count(*) >= 2"""

TRACKS_WITH_SEVERAL_TAG_ROWS_SQL = """
SELECT track_id, count(*) AS n_rows, count(DISTINCT {'t': tags}) AS n_lists
FROM track_tags GROUP BY track_id HAVING count(*) >= 2"""

UNMAPPED_LISTENED_SONGS_SQL = _VALID + """
SELECT song_id, count(DISTINCT user_id) AS n_listeners,
       CAST(sum(play_count) AS BIGINT) AS total_plays
FROM valid
WHERE song_id NOT IN (SELECT song_id FROM track_songs WHERE song_id IS NOT NULL)
GROUP BY song_id"""

LISTENER_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT song_id) AS n_songs,
       CAST(coalesce(sum(CASE WHEN song_id IS NOT NULL THEN play_count END), 0) AS BIGINT)
         AS total_plays
FROM listens GROUP BY user_id"""

SONG_NEIGHBOURS_FROM_FAVOURITES_SQL = _VALID + """,
fav AS (
  SELECT DISTINCT user_id, song_id FROM (
    SELECT user_id, song_id,
           row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, song_id DESC) AS r
    FROM valid)
  WHERE r <= 20),
together AS (
  SELECT a.song_id, b.song_id AS other_song_id, count(*) AS together
  FROM fav a JOIN fav b ON a.user_id = b.user_id AND a.song_id <> b.song_id
  GROUP BY 1, 2)
SELECT song_id, other_song_id, together, CAST(rank AS BIGINT) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id
                               ORDER BY together DESC, other_song_id DESC) AS rank
  FROM together)
WHERE rank <= 10"""

TAG_PAIR_COUNTS_SQL = """
WITH rows AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(tags, lambda x: x IS NOT NULL)) AS t
  FROM track_tags),
elems AS (SELECT rid, unnest(t) AS tag FROM rows)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM elems a JOIN elems b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2"""


def _listens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listens")


def _song_tags(spark: SparkSession, folder: str) -> DataFrame:
    return remap_ids(read_table(spark, folder, "track_tags"),
                     read_table(spark, folder, "track_songs"))


def drop_untagged_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Track tag rows that carry at least one tag, null elements removed."""
    tags = read_table(spark, folder, "track_tags").select("track_id", clean_tags("tags").alias("tags"))
    return tags.where(F.size("tags") > 0)


def explode_song_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per song and tag position of the song tag lists."""
    return prof.exploded_tags(_song_tags(spark, folder))


def first_tags_per_track(spark: SparkSession, folder: str) -> DataFrame:
    """Every tagged track's list cut to its first five tags."""
    return drop_untagged_tracks(spark, folder).select("track_id", head("tags", 5).alias("tags"))


def tag_list_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many track tag rows carry 0, 1, 2, ... tags."""
    return prof.tag_list_lengths(read_table(spark, folder, "track_tags"))


def global_top_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 listeners with the most plays over the whole history."""
    totals = prof.total_plays_per_listener(valid_listens(_listens(spark, folder)))
    return top_k(totals, ("total_plays", "user_id"), 100)


def listener_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Every listener's five most-played songs."""
    return top_k(valid_listens(_listens(spark, folder)), rec.PLAY_ORDER, 5, group_by=["user_id"])


def song_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per song: distinct listeners and total plays."""
    return prof.song_popularity(valid_listens(_listens(spark, folder)))


def top_songs_by_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 songs with the most distinct listeners."""
    popularity = prof.song_popularity(valid_listens(_listens(spark, folder)))
    return top_k(popularity.select("song_id", "n_listeners"), ("n_listeners", "song_id"), 100)


def tag_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How often each tag occurs across all song tag lists."""
    return prof.tag_frequencies(_song_tags(spark, folder))


def listener_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's ten most frequent tags over the songs they played."""
    counts = user_tag_counts(valid_listens(_listens(spark, folder)), _song_tags(spark, folder))
    return top_k(counts, ("tag_count", "tag"), 10, group_by=["user_id"])


def overlap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """For each target, how many co-listeners share 1, 2, 3, ... of its seed rows."""
    listens = _listens(spark, folder)
    targets = distinct_targets(read_table(spark, folder, "target_users"))
    return rec.overlap_histogram(listens, rec.seed_songs(listens, targets))


def conflicting_listen_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listener and song pairs given with more than one play count."""
    return prof.conflicting_counts(valid_listens(_listens(spark, folder)))


def duplicate_listen_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Listen rows that occur more than once, with their number of copies."""
    return prof.duplicate_rows(_listens(spark, folder))


def tracks_with_several_tag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with more than one tag row and the number of different lists."""
    return prof.tracks_with_several_rows(read_table(spark, folder, "track_tags"))


def unmapped_listened_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Listened songs that no track maps to, so they can never carry tags."""
    return prof.unmapped_songs(valid_listens(_listens(spark, folder)),
                               read_table(spark, folder, "track_songs"))


def listener_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: rows, distinct songs and total plays."""
    return prof.listener_summary(_listens(spark, folder))


def song_neighbours_from_favourites(spark: SparkSession, folder: str) -> DataFrame:
    """For each song, the ten songs most often among the same listeners' 20 favourites."""
    return prof.favourite_song_pairs(valid_listens(_listens(spark, folder)))


def tag_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many track tag rows carry each unordered pair of different tags."""
    return prof.tag_pairs(read_table(spark, folder, "track_tags"))


CLEAN_SONG_TAG_PROFILES_SQL = """
WITH spelled AS (
  SELECT track_id, trim(regexp_replace(tag, '[ \\t\\n\\r\\f]+', ' ', 'g'), ' ') AS spelling
  FROM (SELECT track_id, unnest(tags) AS tag FROM track_tags) WHERE tag IS NOT NULL),
keyed AS (SELECT *, nfc_normalize(lower(spelling)) AS key FROM spelled WHERE spelling <> ''),
names AS (
  SELECT key, arg_min(spelling, (-n, spelling)) AS tag
  FROM (SELECT key, spelling, count(*) AS n FROM keyed GROUP BY 1, 2) GROUP BY key)
SELECT m.song_id, n.tag, count(DISTINCT k.track_id) AS n_tracks
FROM keyed k JOIN names n ON n.key = k.key JOIN track_songs m ON m.track_id = k.track_id
WHERE m.song_id IS NOT NULL GROUP BY 1, 2"""


def clean_song_tag_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One tag profile per song, with spelling variants merged: ``(song_id, tag, n_tracks)``.

    Variants differ in white space, case or the way accents are stored, and go
    under the name that is most frequent over all tracks.
    """
    return prof.song_tag_profiles(read_table(spark, folder, "track_tags"),
                                  read_table(spark, folder, "track_songs"))


def _names_sql(column: str, other: str) -> str:
    """Every spelling of an id with its key, and the name that its key goes by."""
    return f"""
  SELECT key, arg_min(id, (-n, id)) AS name FROM (
    SELECT id, {_key_sql("id")} AS key, count(*) AS n FROM (
      SELECT {column} AS id FROM listens UNION ALL SELECT {column} FROM {other})
    WHERE id IS NOT NULL GROUP BY id)
  GROUP BY key"""


def _key_sql(column: str) -> str:
    return (f"translate(trim({column}, ' '), "
            "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")


CLEAN_PLAY_HISTORY_SQL = f"""
WITH listeners AS ({_names_sql("user_id", "target_users")}),
songs AS ({_names_sql("song_id", "track_songs")})
SELECT u.name AS user_id, s.name AS song_id, max(l.play_count) AS play_count
FROM listens l JOIN listeners u ON u.key = {_key_sql("l.user_id")}
JOIN songs s ON s.key = {_key_sql("l.song_id")}
WHERE l.play_count IS NOT NULL GROUP BY 1, 2"""


def clean_play_history(spark: SparkSession, folder: str) -> DataFrame:
    """The play table with misspelt ids repaired and one count per pair, published as ``clean_plays``."""
    path = f"{new_run_dir(spark, 'clean_play_history')}/plays"
    settled_plays(_listens(spark, folder), read_table(spark, folder, "target_users"),
                  read_table(spark, folder, "track_songs")).write.parquet(path)
    publish(spark, "clean_plays", folder, path)
    return spark.read.parquet(path)

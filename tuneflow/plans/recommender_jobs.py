"""Named recommender jobs over a folder of tables.

Each job takes ``(spark, folder)``, reads ``listens``, ``target_users``,
``track_tags`` and ``track_songs`` from the folder, and returns a DataFrame.
Jobs that must leave tables behind write them into a new run folder under the
session's shared folder (see ``tuneflow.session``) and return what they wrote.

Each ``*_SQL`` constant states the same result in plain SQL over views named
after the tables; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneflow.operators.aggregations import user_tag_counts as count_user_tags
from tuneflow.operators.audience import best_fitting_rows
from tuneflow.operators.factors import dense_ids
from tuneflow.operators.joins import remap_ids
from tuneflow.operators.joins import user_tags as attach_user_tags
from tuneflow.operators.similarity import most_similar
from tuneflow.plans import recommend as rec
from tuneflow.publishing import publish
from tuneflow.session import new_run_dir, table_store
from tuneflow.sources.tables import distinct_targets, load_listening, valid_listens
from tuneflow.sources.textio import read_matrix, write_delimited

# ---------------------------------------------------------------------------
# Equivalent SQL, built from shared steps.

_VALID = """valid AS (
  SELECT user_id, song_id, play_count FROM listens
  WHERE song_id IS NOT NULL AND play_count IS NOT NULL)"""
_TARGETS = "targets AS (SELECT DISTINCT user_id AS target_id FROM target_users)"
_SEEDS = """seeds AS (
  SELECT * FROM (
    SELECT t.target_id, v.song_id, v.play_count,
           row_number() OVER (PARTITION BY t.target_id
                              ORDER BY v.play_count DESC, v.song_id DESC) AS rank
    FROM targets t JOIN valid v ON v.user_id = t.target_id)
  WHERE rank <= 20)"""
_CO = """co AS (SELECT s.target_id, v.user_id FROM seeds s JOIN valid v ON v.song_id = s.song_id)"""
_OVERLAP = """overlap AS (
  SELECT target_id, user_id, count(*) AS overlap FROM co GROUP BY target_id, user_id)"""
_NEIGHBOURS = """neighbours AS (
  SELECT * FROM (
    SELECT target_id, user_id, overlap,
           row_number() OVER (PARTITION BY target_id
                              ORDER BY overlap DESC, user_id DESC) AS rank
    FROM overlap)
  WHERE rank <= 100)"""
_CANDIDATES = """candidates AS (
  SELECT * FROM (
    SELECT n.target_id, v.user_id, v.song_id, v.play_count,
           row_number() OVER (PARTITION BY n.target_id, n.user_id
                              ORDER BY v.play_count DESC, v.song_id DESC) AS rank
    FROM neighbours n JOIN valid v ON v.user_id = n.user_id)
  WHERE rank <= 5)"""
_SONG_TAGS = """song_tags AS (
  SELECT m.song_id, t.tags
  FROM (SELECT track_id, list_filter(tags, lambda x: x IS NOT NULL) AS tags FROM track_tags) t
  JOIN track_songs m ON m.track_id = t.track_id
  WHERE m.song_id IS NOT NULL AND len(t.tags) > 0)"""
_BAG = """bag AS (
  SELECT target_id, unnest(tags) AS tag FROM (
    SELECT c.target_id, st.tags[1:5] AS tags
    FROM candidates c JOIN song_tags st ON st.song_id = c.song_id))"""
_VOCAB = "vocabulary AS (SELECT DISTINCT target_id, tag FROM bag)"
_UTC = """utc AS (
  SELECT user_id, tag, count(*) AS tag_count FROM (
    SELECT v.user_id, unnest(st.tags) AS tag
    FROM valid v JOIN song_tags st ON st.song_id = v.song_id)
  GROUP BY user_id, tag)"""
_SCORES = """song_tag_set AS (
  SELECT DISTINCT song_id, tag FROM (SELECT song_id, unnest(tags) AS tag FROM song_tags)),
pairs AS (SELECT DISTINCT target_id, song_id FROM candidates),
scores AS (
  SELECT p.target_id, p.song_id, CAST(coalesce(sum(u.tag_count), 0) AS BIGINT) AS score
  FROM pairs p
  LEFT JOIN song_tag_set g ON g.song_id = p.song_id
  LEFT JOIN vocabulary vo ON vo.target_id = p.target_id AND vo.tag = g.tag
  LEFT JOIN utc u ON u.user_id = p.target_id AND u.tag = vo.tag
  GROUP BY p.target_id, p.song_id)"""
_RECS = """recs AS (
  SELECT * FROM (
    SELECT target_id, song_id, score,
           row_number() OVER (PARTITION BY target_id
                              ORDER BY score DESC, song_id DESC) AS rank
    FROM scores)
  WHERE rank <= 20)"""


def _with(*steps: str) -> str:
    return "WITH " + ",\n".join(steps) + "\n"


_UP_TO_NEIGHBOURS = (_VALID, _TARGETS, _SEEDS, _CO, _OVERLAP, _NEIGHBOURS)
_UP_TO_VOCAB = _UP_TO_NEIGHBOURS + (_CANDIDATES, _SONG_TAGS, _BAG, _VOCAB)
_UP_TO_RECS = _UP_TO_VOCAB + (_UTC, _SCORES, _RECS)

TARGET_SEED_SONGS_SQL = _with(_VALID, _TARGETS, _SEEDS) + """
SELECT target_id, song_id, play_count, CAST(rank AS BIGINT) AS rank FROM seeds"""

SEED_CO_LISTENERS_SQL = _with(_VALID, _TARGETS, _SEEDS, _CO) + "SELECT target_id, user_id FROM co"

CO_LISTENER_OVERLAP_SQL = _with(_VALID, _TARGETS, _SEEDS, _CO, _OVERLAP) + """
SELECT target_id, user_id, CAST(overlap AS BIGINT) AS overlap FROM overlap"""

TOP_NEIGHBOURS_SQL = _with(*_UP_TO_NEIGHBOURS) + """
SELECT target_id, user_id, CAST(overlap AS BIGINT) AS overlap, CAST(rank AS BIGINT) AS rank
FROM neighbours"""

NEIGHBOURS_EXCLUDING_SELF_SQL = _with(_VALID, _TARGETS, _SEEDS, _CO, _OVERLAP) + """
SELECT target_id, user_id, CAST(overlap AS BIGINT) AS overlap, CAST(rank AS BIGINT) AS rank
FROM (SELECT target_id, user_id, overlap,
             row_number() OVER (PARTITION BY target_id ORDER BY overlap DESC, user_id DESC) AS rank
      FROM overlap WHERE user_id <> target_id)
WHERE rank <= 100"""

NEIGHBOUR_CANDIDATE_SONGS_SQL = _with(*_UP_TO_NEIGHBOURS, _CANDIDATES) + """
SELECT target_id, user_id, song_id, play_count, CAST(rank AS BIGINT) AS rank FROM candidates"""

REMAP_TRACK_TAGS_SQL = _with(_SONG_TAGS) + "SELECT song_id, tags FROM song_tags"

CANDIDATE_TAG_BAG_SQL = _with(*_UP_TO_NEIGHBOURS, _CANDIDATES, _SONG_TAGS, _BAG) + """
SELECT target_id, tag FROM bag"""

NEIGHBOURHOOD_TAG_VOCABULARY_SQL = _with(*_UP_TO_VOCAB) + "SELECT target_id, tag FROM vocabulary"

USER_TAG_LISTS_SQL = _with(_VALID, _SONG_TAGS) + """
SELECT v.user_id, st.tags FROM valid v JOIN song_tags st ON st.song_id = v.song_id"""

USER_TAG_COUNTS_SQL = _with(_VALID, _SONG_TAGS, _UTC) + """
SELECT user_id, tag, CAST(tag_count AS BIGINT) AS tag_count FROM utc"""

CANDIDATE_TAG_SCORES_SQL = _with(*_UP_TO_VOCAB, _UTC, _SCORES) + """
SELECT target_id, song_id, score FROM scores"""

TOP_RECOMMENDATIONS_SQL = _with(*_UP_TO_RECS) + """
SELECT target_id, song_id, score, CAST(rank AS BIGINT) AS rank FROM recs"""

# What the stages say about each target, one row per fact, to compare two runs.
RECOMMENDER_FACTS_SQL = _with(*_UP_TO_RECS) + """
SELECT target_id, 'seed' AS what, song_id AS item, 0 AS n, 0 AS place FROM seeds
UNION SELECT target_id, 'neighbour', user_id, 0, 0 FROM neighbours
UNION SELECT target_id, 'candidate', song_id, 0, 0 FROM candidates
UNION SELECT user_id, 'tag', tag, tag_count, 0 FROM utc JOIN targets ON target_id = user_id
UNION SELECT target_id, 'result', song_id, score, rank FROM recs"""

RECOMMEND_EXCLUDING_HEARD_SQL = _with(*_UP_TO_VOCAB, _UTC, _SCORES) + """
SELECT target_id, song_id, score, CAST(rank AS BIGINT) AS rank FROM (
  SELECT s.target_id, s.song_id, s.score,
         row_number() OVER (PARTITION BY s.target_id ORDER BY s.score DESC, s.song_id DESC) AS rank
  FROM scores s
  WHERE NOT EXISTS (SELECT 1 FROM listens l
                    WHERE l.user_id = s.target_id AND l.song_id = s.song_id))
WHERE rank <= 20"""

RECOMMEND_ALL_LISTENERS_SQL = _with(
    _VALID, "targets AS (SELECT DISTINCT user_id AS target_id FROM valid)",
    *_UP_TO_RECS[2:]) + """
SELECT target_id, song_id, score, CAST(rank AS BIGINT) AS rank FROM recs"""

TARGET_RUN_REPORT_SQL = _with(*_UP_TO_RECS) + """
SELECT t.target_id,
  CAST((SELECT count(*) FROM seeds s WHERE s.target_id = t.target_id) AS BIGINT) AS n_seeds,
  CAST((SELECT count(*) FROM neighbours n WHERE n.target_id = t.target_id) AS BIGINT)
    AS n_neighbours,
  CAST((SELECT count(DISTINCT song_id) FROM candidates c WHERE c.target_id = t.target_id)
    AS BIGINT) AS n_candidates,
  CAST((SELECT count(*) FROM vocabulary v WHERE v.target_id = t.target_id) AS BIGINT)
    AS n_vocabulary,
  CAST((SELECT count(*) FROM recs r WHERE r.target_id = t.target_id) AS BIGINT)
    AS n_recommended,
  CAST((SELECT count(*) FROM recs r WHERE r.target_id = t.target_id
        AND EXISTS (SELECT 1 FROM listens l WHERE l.user_id = r.target_id
                    AND l.song_id = r.song_id)) AS BIGINT) AS n_heard
FROM targets t"""


# ---------------------------------------------------------------------------
# Jobs.

def _inputs(spark: SparkSession, folder: str):
    t = load_listening(spark, folder)
    return (t["listens"], distinct_targets(t["target_users"]),
            remap_ids(t["track_tags"], t["track_songs"]))


def target_seed_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Each target listener's 20 most-played songs, the seeds of the neighbour search."""
    listens, targets, _ = _inputs(spark, folder)
    return rec.seed_songs(listens, targets)


def seed_co_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Every listener of a target's seed song, once per seed row and listen row."""
    listens, targets, _ = _inputs(spark, folder)
    return rec.seed_co_listeners(listens, rec.seed_songs(listens, targets))


def co_listener_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and co-listener, the number of seed-song matches."""
    listens, targets, _ = _inputs(spark, folder)
    return rec.co_listener_overlap(listens, rec.seed_songs(listens, targets))


def top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's 100 listeners with the most seed-song overlap."""
    listens, targets, _ = _inputs(spark, folder)
    return rec.similar_users(listens, targets)


def similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds, overlap and the 100 nearest listeners of every target, as one plan."""
    listens, targets, _ = _inputs(spark, folder)
    return rec.similar_users(listens, targets, n_seeds=20, n_neighbours=100)


def neighbours_excluding_self(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's 100 nearest listeners, the target itself removed before the cut."""
    listens, targets, _ = _inputs(spark, folder)
    return rec.similar_users(listens, targets, exclude_self=True)


def neighbour_candidate_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Each neighbour's 5 most-played songs, candidates for the neighbour's target."""
    listens, targets, _ = _inputs(spark, folder)
    return rec.candidate_songs(listens, rec.similar_users(listens, targets))


def remap_track_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag lists re-keyed from track to song, written as a table and read back."""
    t = load_listening(spark, folder)
    out = f"{new_run_dir(spark, 'remap_track_tags')}/song_tags"
    remap_ids(t["track_tags"], t["track_songs"]).write.parquet(out)
    return spark.read.parquet(out)


def candidate_tag_bag(spark: SparkSession, folder: str) -> DataFrame:
    """The first five tags of every tag row of every candidate occurrence, per target."""
    listens, targets, song_tags = _inputs(spark, folder)
    candidates = rec.candidate_songs(listens, rec.similar_users(listens, targets))
    return rec.candidate_tag_bag(candidates, song_tags)


def neighbourhood_tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct neighbourhood tags per target, also written as lines in tag byte order."""
    listens, targets, song_tags = _inputs(spark, folder)
    candidates = rec.candidate_songs(listens, rec.similar_users(listens, targets))
    run = new_run_dir(spark, "neighbourhood_tag_vocabulary")
    rec.tag_vocabulary(candidates, song_tags).write.parquet(f"{run}/vocabulary")
    vocabulary = spark.read.parquet(f"{run}/vocabulary")
    write_delimited(vocabulary, f"{run}/vocabulary_lines", ["target_id", "tag"],
                    order_by=["tag", "target_id"])
    return vocabulary


def neighbourhood_vocabulary_from_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Steps 6 to 8 in one job: neighbours to each target's distinct candidate tags."""
    listens, targets, song_tags = _inputs(spark, folder)
    neighbours = rec.similar_users(listens, targets)
    return rec.neighbourhood_vocabulary(listens, neighbours, song_tags, n_songs=5, n_tags=5)


def user_tag_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid listen row's song tag lists, attached to the listener."""
    listens, _, song_tags = _inputs(spark, folder)
    return attach_user_tags(valid_listens(listens), song_tags)


def user_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each tag occurs over the tag lists of the songs each listener played."""
    listens, _, song_tags = _inputs(spark, folder)
    return count_user_tags(valid_listens(listens), song_tags)


def _stages(spark: SparkSession, job: str, listens: DataFrame, targets: DataFrame,
            song_tags: DataFrame, **options) -> dict[str, DataFrame]:
    """Run the recommender with every shared stage stored in a new run folder.

    Song tags feed three branches and the neighbours and candidates two each, so
    each is written once and read back; this also cuts the lineage a
    recovering task would otherwise replay.
    """
    store = table_store(spark, new_run_dir(spark, job))
    return rec.recommendation_stages(listens, targets, store("song_tags", song_tags),
                                     store=store, **options)


def candidate_tag_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's distinct candidate songs scored by tag affinity."""
    listens, targets, song_tags = _inputs(spark, folder)
    return _stages(spark, "candidate_tag_scores", listens, targets, song_tags)["scores"]


def top_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's 20 best-scoring candidate songs."""
    listens, targets, song_tags = _inputs(spark, folder)
    return rec.recommend(listens, targets, song_tags)


def recommend_for_targets(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end recommendations for every target, published as ``recommendations``."""
    listens, targets, song_tags = _inputs(spark, folder)
    run = new_run_dir(spark, "recommend_for_targets")
    store = table_store(spark, run)
    stages = rec.recommendation_stages(listens, targets, store("song_tags", song_tags), store=store)
    publish(spark, "recommendations", folder, f"{run}/recommendations")
    return stages["recommendations"]


def recommend_excluding_heard(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations without songs the target already has a listen row for."""
    listens, targets, song_tags = _inputs(spark, folder)
    return _stages(spark, "recommend_excluding_heard", listens, targets, song_tags,
                   exclude_heard_songs=True)["recommendations"]


def recommend_all_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations for every listener with a valid listen row, written to a run folder."""
    listens, _, song_tags = _inputs(spark, folder)
    everyone = valid_listens(listens).select(F.col("user_id").alias("target_id")).distinct()
    return _stages(spark, "recommend_all_listeners", listens, everyone,
                   song_tags)["recommendations"]


def target_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per target: size of every stage of the run and how many results were already heard."""
    listens, targets, song_tags = _inputs(spark, folder)
    return run_report(listens, targets,
                      _stages(spark, "target_run_report", listens, targets, song_tags))


def run_report(listens: DataFrame, targets: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Stage sizes per target from ``recommendation_stages``; zeros where a stage is empty."""
    def per_target(df: DataFrame, name: str, distinct_col: str | None = None) -> DataFrame:
        agg = (F.countDistinct(distinct_col) if distinct_col else F.count(F.lit(1)))
        return df.groupBy("target_id").agg(agg.cast("bigint").alias(name))

    recs = stages["recommendations"]
    heard = (listens.where(F.col("song_id").isNotNull())
             .select(F.col("user_id").alias("target_id"), "song_id").distinct())
    parts = [
        per_target(stages["seeds"], "n_seeds"),
        per_target(stages["neighbours"], "n_neighbours"),
        per_target(stages["candidates"], "n_candidates", "song_id"),
        per_target(stages["vocabulary"], "n_vocabulary"),
        per_target(recs, "n_recommended"),
        per_target(recs.join(heard, ["target_id", "song_id"], "left_semi"), "n_heard"),
    ]
    report = targets.select("target_id")
    for part in parts:
        report = report.join(part, "target_id", "left")
    names = ["n_seeds", "n_neighbours", "n_candidates", "n_vocabulary", "n_recommended",
             "n_heard"]
    return report.select("target_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
                                        for n in names])




WRITE_RECOMMENDATION_LINES_SQL = _with(*_UP_TO_RECS) + """
SELECT target_id || '    ' || song_id || '    ' || CAST(score AS VARCHAR) AS line FROM recs"""

WRITE_SONG_TAG_LINES_SQL = _with(_SONG_TAGS) + """
SELECT song_id || '    ' || array_to_string(tags, '    ') AS line FROM song_tags"""


def write_recommendation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations written as ``target    song    score`` lines into a new folder.

    Returns the written lines, read back.  A value containing the separator or a
    line break fails the job instead of producing a line that reads back wrong.
    """
    listens, targets, song_tags = _inputs(spark, folder)
    out = f"{new_run_dir(spark, 'write_recommendation_lines')}/lines"
    write_delimited(rec.recommend(listens, targets, song_tags), out,
                    ["target_id", "song_id", "score"])
    return spark.read.text(out, lineSep="\n").withColumnRenamed("value", "line")


def write_song_tag_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Song tag lists written as ``song    tag    tag ...`` lines into a new folder."""
    _, _, song_tags = _inputs(spark, folder)
    out = f"{new_run_dir(spark, 'write_song_tag_lines')}/lines"
    write_delimited(song_tags, out, ["song_id"], list_column="tags")
    return spark.read.text(out, lineSep="\n").withColumnRenamed("value", "line")


RECOMMENDATION_SONG_REACH_SQL = _with(*_UP_TO_RECS) + """
SELECT song_id, count(*) AS n_targets, CAST(min(rank) AS BIGINT) AS best_rank,
       CAST(sum(CASE WHEN rank = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_first,
       round(avg(rank), 6) AS mean_rank
FROM recs GROUP BY song_id"""


def recommendation_song_reach(spark: SparkSession, folder: str) -> DataFrame:
    """How widely each song is recommended: targets reached, best and mean rank.

    A song recommended to most targets, typically the hit that everyone's
    neighbours play, shows the popularity bias of a run at a glance.
    ``(song_id, n_targets, best_rank, n_first, mean_rank)``.
    """
    listens, targets, song_tags = _inputs(spark, folder)
    recs = rec.recommend(listens, targets, song_tags)
    return (recs.groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("n_targets"), F.min("rank").alias("best_rank"),
                 F.sum((F.col("rank") == 1).cast("bigint")).alias("n_first"),
                 F.round(F.avg("rank"), 6).alias("mean_rank")))


def similar_songs_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten songs with the most similar tags for every tagged song, played or not."""
    _, _, song_tags = _inputs(spark, folder)
    return most_similar(song_tags, k=10)


EXPLAIN_RECOMMENDATIONS_SQL = _with(*_UP_TO_RECS) + """,
earned AS (
  SELECT r.target_id, r.song_id, list(u.tag ORDER BY u.tag_count DESC, u.tag DESC) AS tags,
         list(CAST(u.tag_count AS BIGINT) ORDER BY u.tag_count DESC, u.tag DESC) AS points
  FROM recs r JOIN song_tag_set g ON g.song_id = r.song_id
  JOIN vocabulary v ON v.target_id = r.target_id AND v.tag = g.tag
  JOIN utc u ON u.user_id = r.target_id AND u.tag = g.tag
  GROUP BY 1, 2),
supporters AS (
  SELECT target_id, song_id, count(DISTINCT user_id) AS n_neighbours FROM candidates GROUP BY 1, 2)
SELECT r.target_id, r.song_id, r.score, CAST(r.rank AS BIGINT) AS rank,
       coalesce(e.tags, []) AS tags, coalesce(e.points, []) AS points, s.n_neighbours
FROM recs r JOIN supporters s ON s.target_id = r.target_id AND s.song_id = r.song_id
LEFT JOIN earned e ON e.target_id = r.target_id AND e.song_id = r.song_id"""


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Every recommended song with the tags that earned its score and its supporting listeners."""
    listens, targets, song_tags = _inputs(spark, folder)
    song_tags = table_store(spark, new_run_dir(spark, "explain_recommendations"))(
        "song_tags", song_tags)
    return rec.explain_recommendations(
        _stages(spark, "explain_recommendations", listens, targets, song_tags), song_tags)


# Among listeners who fit equally well any may come first, so this states only the fits.
FITS_OF_FIRST_AUDIENCE_SQL = _with(_VALID, _SONG_TAGS, _UTC) + """,
new_tags AS (
  SELECT DISTINCT song_id, tag FROM (SELECT song_id, unnest(tags) AS tag FROM song_tags)
  WHERE song_id NOT IN (SELECT song_id FROM listens WHERE song_id IS NOT NULL)),
sizes AS (SELECT song_id, count(*) AS n FROM new_tags GROUP BY 1),
lengths AS (SELECT user_id, sqrt(sum(tag_count * tag_count)) AS length FROM utc GROUP BY 1),
fits AS (
  SELECT g.song_id, u.user_id, sum(u.tag_count) / sqrt(any_value(s.n)) / any_value(l.length) AS fit
  FROM new_tags g JOIN utc u ON u.tag = g.tag JOIN sizes s ON s.song_id = g.song_id
  JOIN lengths l ON l.user_id = u.user_id GROUP BY 1, 2)
SELECT song_id, round(fit, 9) AS fit, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY fit DESC) AS rank FROM fits)
WHERE rank <= 100"""


def first_audience_of_new_songs(spark: SparkSession, folder: str) -> DataFrame:
    """For each tagged song without plays, the 100 listeners whose taste fits its tags best.

    The song-by-tag and listener-by-tag matrices are written as text for other tools,
    with numbered rows and columns, and the scores come from what was written.
    """
    listens, _, song_tags = _inputs(spark, folder)
    run = new_run_dir(spark, "first_audience_of_new_songs")
    store = table_store(spark, run)
    song_tags = store("song_tags", song_tags)
    new = song_tags.join(listens.select("song_id"), "song_id", "left_anti")
    song_cells = store("song_cells", new.select("song_id", F.explode("tags").alias("tag")).distinct()
                       .withColumn("value", F.lit(1)))
    listener_cells = store("listener_cells", count_user_tags(valid_listens(listens), song_tags)
                           .withColumnRenamed("tag_count", "value"))
    tags = song_cells.select("tag").union(listener_cells.select("tag"))
    tag_ids = store("tags", dense_ids(tags, "tag", "col_id").withColumn("col_id", F.expr("col_id + 1")))

    def written(cells: DataFrame, name: str, owner: str) -> tuple[DataFrame, DataFrame]:
        ids = store(f"{name}_rows", dense_ids(cells, owner, "row_id").withColumn(
            "row_id", F.expr("row_id + 1")))
        write_delimited(cells.join(ids, owner).join(tag_ids, "tag"), f"{run}/{name}_matrix",
                        ["row_id", "col_id", "value"], sep="\t")
        return ids, read_matrix(spark, f"{run}/{name}_matrix")

    songs, song_matrix = written(song_cells, "song", "song_id")
    listeners, listener_matrix = written(listener_cells, "listener", "user_id")
    best = best_fitting_rows(song_matrix, listener_matrix, k=100)
    return (best.join(songs.withColumnRenamed("row_id", "song"), "song")
            .join(listeners.withColumnRenamed("row_id", "listener"), "listener")
            .select("song_id", "user_id", "fit", "rank"))

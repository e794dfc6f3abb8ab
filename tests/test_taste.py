"""Groups of similar taste, and the listeners for songs that nobody has played."""

from __future__ import annotations

import math
import os
import random

import pytest
from oracle import bag, duck_rows
from tuneflow.operators.taste import fill_groups
from tuneflow.plans import recommender_jobs

# Songs taken up later that stood on the chart of the listener's group.
CHART_HITS_SQL = """
WITH rated AS (
  SELECT * FROM monthly_listens WHERE song_id IS NOT NULL AND play_count IS NOT NULL),
plays AS (SELECT DISTINCT user_id, song_id FROM rated WHERE month < DATE '2026-12-01'),
later AS (SELECT DISTINCT user_id, song_id FROM rated WHERE month >= DATE '2026-12-01'),
grouped AS (SELECT user_id, {group} AS g FROM read_parquet('{path}/*.parquet')),
counts AS (
  SELECT g, song_id, count(*) AS n FROM plays p JOIN grouped USING (user_id) GROUP BY 1, 2),
charts AS (
  SELECT u.user_id, c.song_id,
         row_number() OVER (PARTITION BY u.user_id ORDER BY c.n DESC, c.song_id DESC) AS place
  FROM grouped u JOIN counts c ON c.g = u.g
  WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.user_id = u.user_id AND p.song_id = c.song_id))
SELECT count(*) FROM charts JOIN later USING (user_id, song_id) WHERE place <= 20"""


def test_empty_groups_get_a_listener_each(spark):
    rows = spark.createDataFrame([(f"u{i}", 2 if i else 4) for i in range(6)],
                                 "user_id string, taste_group bigint")
    filled = fill_groups(rows, 5).collect()
    assert len(filled) == 6 and {row.taste_group for row in filled} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_audiences_of_the_given_tables(spark, request, scale):
    folder = request.getfixturevalue(scale)
    if not os.path.exists(folder):
        pytest.skip("no such tables")
    got = recommender_jobs.first_audience_of_new_songs(spark, folder).collect()
    assert len({(row.song_id, row.user_id) for row in got}) == len(got) > 0
    _, want = duck_rows(folder, recommender_jobs.FITS_OF_FIRST_AUDIENCE_SQL)
    assert bag((row.song_id, round(row.fit, 9), row.rank) for row in got) == bag(want)

"""Equivalent SQL for the final results of the streaming jobs, over views named after tables."""

SONG_PLAY_TOTALS_SQL = """
SELECT song_id, count(*) AS n_rows, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS total_plays
FROM listens WHERE song_id IS NOT NULL GROUP BY song_id"""

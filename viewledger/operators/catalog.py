"""The playable catalog: one row per movie and per episode.

Titles are the supertype of movies and series; an episode belongs to a series
and so to the series' title.  Resolving an item to its title, studio and
duration is one join against this table, keyed by ``(item_kind, item_id)``.
The catalog is fixed in size, so callers broadcast it behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger import schema as S

PLAYABLE_COLUMNS = ["item_kind", "item_id", "title_id", "title_name", "active", "studio_id",
                    "studio_name", "season_no", "episode_no", "episode_name", "duration_s"]


def playable_items(titles: DataFrame, studios: DataFrame, movies: DataFrame,
                   episodes: DataFrame) -> DataFrame:
    """Accepted movies and episodes with title, studio and duration.

    Inputs are accepted rows: every accepted movie has an accepted FILME
    title, every accepted episode an accepted series and so a SERIE title,
    and every accepted title an accepted studio.
    """
    t = titles.select("title_id", "title_name", "active", "studio_id")
    s = studios.select("studio_id", "studio_name")
    titled = t.join(s, "studio_id")
    movie_items = movies.select(
        F.lit(S.ITEM_MOVIE).alias("item_kind"), F.col("movie_id").alias("item_id"),
        F.col("movie_id").alias("title_id"),
        F.lit(None).cast("int").alias("season_no"), F.lit(None).cast("int").alias("episode_no"),
        F.lit(None).cast("string").alias("episode_name"), "duration_s")
    episode_items = episodes.select(
        F.lit(S.ITEM_EPISODE).alias("item_kind"), F.col("episode_id").alias("item_id"),
        F.col("series_id").alias("title_id"), "season_no", "episode_no", "episode_name",
        "duration_s")
    items = movie_items.unionByName(episode_items)
    return items.join(titled, "title_id").select(*PLAYABLE_COLUMNS)


def resolved_titles(titles: DataFrame, studios: DataFrame, movies: DataFrame,
                    episodes: DataFrame) -> DataFrame:
    """``item_kind, item_id`` to title and studio (no episode detail)."""
    return playable_items(titles, studios, movies, episodes).select(
        "item_kind", "item_id", "title_id", "title_name", "studio_id", "studio_name")

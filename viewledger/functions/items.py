"""The item key: a movie or an episode.

Movie ids and episode ids come from separate sequences and overlap, so an
item is the pair (kind, id).  Facts hold it as two nullable columns with
exactly one set; jobs convert it to ``item_kind``/``item_id`` early so that
joins never compare NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.schema import ITEM_EPISODE, ITEM_MOVIE


def item_kind(movie_id="movie_id") -> Column:
    m = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    return F.when(m.isNotNull(), F.lit(ITEM_MOVIE)).otherwise(F.lit(ITEM_EPISODE))


def item_id(movie_id="movie_id", episode_id="episode_id") -> Column:
    m = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    e = F.col(episode_id) if isinstance(episode_id, str) else episode_id
    return F.coalesce(m, e)


def item_key_text(movie_id="movie_id", episode_id="episode_id") -> Column:
    """Both ids joined by a separator, -1 standing for the absent one."""
    m = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    e = F.col(episode_id) if isinstance(episode_id, str) else episode_id
    return F.concat_ws("-", F.coalesce(m, F.lit(-1)).cast("string"),
                       F.coalesce(e, F.lit(-1)).cast("string"))

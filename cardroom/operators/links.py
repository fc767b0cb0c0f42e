"""Link actions to the games they belong to by game id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.operators._names import as_list
from cardroom.operators.spread import input_bytes

BROADCAST_BYTES = 8_000_000  # of game files, up to which Spark may choose to broadcast them


def link_on_game(actions: DataFrame, games: DataFrame, action_columns: Iterable[str], game_columns: Iterable[str]) -> DataFrame:
    """Every (action, game row) pair with equal non-null game_id, keeping the named columns.

    A game id recorded under two locations links its actions to both. The game side is
    reduced to its distinct (game_id, attributes) first; repeats on the action side cannot
    change a later distinct count, so they are not paid for with an extra shuffle. Few games
    are broadcast. More are looked up in a hash table for each partition, so the actions,
    many times as many, are never held for sorting; skewed game ids are split.
    """
    acols = [c for c in as_list(action_columns) if c != "game_id"]
    gcols = [c for c in as_list(game_columns) if c != "game_id"]
    left = actions.where(F.col("game_id").isNotNull()).select("game_id", *acols)
    right = games.where(F.col("game_id").isNotNull()).select("game_id", *gcols).distinct()
    if input_bytes(games) > BROADCAST_BYTES:
        right = right.hint("shuffle_hash")
    return left.join(right, "game_id", "inner")

"""Fixed schemas of the three entities and the landing-line table.

Inputs are always read under these schemas, never inferred, so a malformed file cannot
change a column's type. Every field is nullable: ids repeat and may be missing.
"""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

EVENT = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("game_id", LongType(), True),
        StructField("player_id", LongType(), True),
        StructField("event_type", StringType(), True),
        StructField("event_time", TimestampType(), True),
    ]
)

GAME = StructType(
    [
        StructField("game_id", LongType(), True),
        StructField("location", StringType(), True),
        StructField("type", StringType(), True),
        StructField("started_at", TimestampType(), True),
        StructField("tournament_id", LongType(), True),
    ]
)

PLAYER = StructType(
    [
        StructField("id", LongType(), True),
        StructField("last_name", StringType(), True),
        StructField("first_name", StringType(), True),
        StructField("address", StringType(), True),
        StructField("email", StringType(), True),
        StructField("phone", StringType(), True),
        StructField("description", StringType(), True),
    ]
)

LANDING_LINE = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("received_at", TimestampNTZType(), False),
        StructField("line", StringType(), False),
    ]
)

# Entity schema by landing file kind (the text before the first underscore of a file name).
BY_KIND = {"event": EVENT, "game": GAME, "player": PLAYER}

# Action kinds and game kinds the generators draw from; reads do not enforce them.
EVENT_TYPES = ("CALL", "FOLD", "RAISE")
GAME_TYPES = ("POKER", "BLACKJACK", "BACCARAT", "OMAHA")

EVENT_COLUMNS = tuple(EVENT.fieldNames())
GAME_COLUMNS = tuple(GAME.fieldNames())
PLAYER_COLUMNS = tuple(PLAYER.fieldNames())

"""Jobs that compare player accounts with each other, for review of duplicates and collusion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardroom.operators.spread import spread
from cardroom.plans.behaviour import UNKNOWN_TIME
from cardroom.plans.players import IDLE_SECONDS, accounts_sharing_email, players_meeting_often, sessions
from cardroom.schemas import EVENT, PLAYER
from cardroom.sources.tables import read_entity
from cardroom.storage import materialize

NAME_EDITS = 2
ADDRESS_EDITS = 3
COMMON_NAME = 32


def linked_players_at_play(players: DataFrame, actions: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Pairs of linked accounts with sessions that overlap, or games that both take part in.

    Only accounts of a group that act on the same day, or in the same game, are compared. Two
    sessions are counted on the day on which the later one starts.
    """
    member = accounts_sharing_email(players).select("player_id", "group_id")
    played = materialize(actions.select("player_id", "game_id", "event_id", "event_time").join(member, "player_id"))
    a, b = F.col("a.player_id") < F.col("b.player_id"), ["player_a", "player_b"]
    pair = [F.col("a.player_id").alias("player_a"), F.col("b.player_id").alias("player_b")]

    taking = played.where("game_id IS NOT NULL").select("group_id", "game_id", "player_id").distinct()
    shared = taking.alias("a").join(taking.alias("b"), ["group_id", "game_id"]).where(a).select(*pair)
    shared = shared.groupBy(*b).agg(F.count("*").alias("shared_games"))

    spans = sessions(played.where(f"event_time <> {UNKNOWN_TIME}"), idle_seconds).join(member, "player_id")
    daily = materialize(spans.select("group_id", "player_id", "started_at", "ended_at", F.explode(
        F.sequence(F.to_date("started_at"), F.to_date("ended_at"))).alias("day")))
    later = F.greatest("a.started_at", "b.started_at")
    overlap = daily.alias("a").join(daily.alias("b"), ["group_id", "day"]).where(
        a & (later <= F.least("a.ended_at", "b.ended_at")) & (F.to_date(later) == F.col("day"))).select(*pair)
    overlap = overlap.groupBy(*b).agg(F.count("*").alias("overlaps"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return overlap.join(shared, b, "full").select(*b, zero("overlaps"), zero("shared_games"))


def _pieces(text: str, edits: int) -> Column:
    """Hashes of the edits + 1 even pieces of the text, each with its number and the text's length.

    After so many edits at least one piece is still whole, and near its place.
    """
    n = edits + 1
    return F.expr(f"""transform(sequence(0, {edits}), i -> xxhash64(length({text}), i,
        substring({text}, 1 + i * length({text}) div {n}, (i + 1) * length({text}) div {n} - i * length({text}) div {n})))""")


def _probes(text: str, edits: int) -> Column:
    """Hashes of all pieces that a text of equal or smaller length, at most so many edits away, may share with this one.

    Some whole piece i has at most i edits before it and at most edits - i behind it, which
    bounds how far it has moved from either end.
    """
    n = edits + 1
    return F.expr(f"""array_distinct(flatten(flatten(transform(sequence(greatest(length({text}) - {edits}, 0), length({text})), size ->
        transform(sequence(0, {edits}), i -> transform(
            filter(sequence(greatest(-i, length({text}) - size - {edits} + i), least(i, length({text}) - size + {edits} - i)),
                   shift -> i * size div {n} + shift >= 0 AND (i + 1) * size div {n} + shift <= length({text})),
            shift -> xxhash64(size, i,
                substring({text}, 1 + i * size div {n} + shift, (i + 1) * size div {n} - i * size div {n}))))))))""")


def _alike(one: str, other: str, edits: int) -> Column:
    return F.levenshtein(one, other, edits) >= 0


def near_texts(texts: DataFrame, text: str, edits: int) -> DataFrame:
    """Pairs (one, other) of the distinct non-null values of a column at most `edits` edits apart, each way round.

    Every value is also paired with itself. Only values that share a piece of equal text are compared.
    """
    own = materialize(texts.select(F.col(text).alias("one")).where("one IS NOT NULL").distinct())
    index = own.select(F.col("one").alias("other"), F.explode(_pieces("one", edits)).alias("key"))
    found = spread(own.select("one", F.explode(_probes("one", edits)).alias("key")), "key").join(spread(index, "key"), "key").where(
        (F.col("one") != F.col("other")) & _alike("one", "other", edits)).select("one", "other").distinct()
    turned = found.select(F.col("other").alias("one"), F.col("one").alias("other"))
    return found.unionByName(turned).distinct().unionByName(own.select("one", F.col("one").alias("other")))


def _agreeing(pairs: DataFrame) -> DataFrame:
    """Of pairs of rows (a, b), those of two players with a contact detail that agrees, and which ones do."""
    one, other = F.col("a.player"), F.col("b.player")
    agrees = {"same_email": F.col("a.email") == F.col("b.email"), "same_phone": F.col("a.phone") == F.col("b.phone"),
              "near_address": _alike("a.address", "b.address", ADDRESS_EDITS)}
    return pairs.where(one != other).select(
        F.least(one, other).alias("player_a"), F.greatest(one, other).alias("player_b"),
        *[F.coalesce(value, F.lit(False)).alias(name) for name, value in agrees.items()]).where(" OR ".join(agrees))


def _sharing_pieces(rows: DataFrame, names: DataFrame, detail: str, edits: int) -> DataFrame:
    """Pairs of players with a near name (one, other in names) and a detail at most `edits` edits apart.

    Only rows whose details share a piece of equal text are compared, however many bear a name.
    """
    own = rows.select("player", "name", F.col(detail).alias("text")).where("text IS NOT NULL").distinct()
    wanted = own.join(names.withColumnRenamed("one", "name"), "name").select(
        F.col("player").alias("one"), F.col("other").alias("name"), F.col("text").alias("near"))
    probes, pieces = wanted.withColumn("key", F.explode(_probes("near", edits))), own.withColumn("key", F.explode(_pieces("text", edits)))
    found = spread(probes, "name", "key").join(spread(pieces, "name", "key"), ["name", "key"]).where(
        (F.col("one") != F.col("player")) & _alike("near", "text", edits))
    return found.select(F.least("one", "player").alias("player_a"), F.greatest("one", "player").alias("player_b")).distinct()


def accounts_of_one_person(players: DataFrame, common: int = COMMON_NAME) -> DataFrame:
    """Pairs of accounts with nearly the same name and a contact detail that agrees.

    Near names are found once over all distinct names. An account is then compared, in all details
    at once, with those that bear its name or one near to it. Only where more than `common` rows
    have each of the two names, accounts first have to share a piece of a detail.
    """
    squeezed = F.lower(F.regexp_replace(F.concat("first_name", "last_name"), r"\s", ""))
    filled = lambda column: F.when(column != "", column)
    rows = materialize(players.where("id IS NOT NULL").select(
        F.col("id").alias("player"), filled(squeezed).alias("name"),
        filled(F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))).alias("email"),
        filled(F.regexp_replace("phone", "[^0-9]", "")).alias("phone"),
        filled(F.regexp_replace(F.lower("address"), r"[^\p{L}\p{N}]", "")).alias("address")).where("name IS NOT NULL"))
    names = materialize(near_texts(rows, "name", NAME_EDITS))
    often = materialize(rows.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") > common).select("name"))

    rare = spread(rows.join(often, "name", "left_anti"), "name")  # dealt out once for all joins by name
    a, b = rare.alias("a"), rare.alias("b")
    near = lambda left, names: left.join(names, F.col("a.name") == F.col("one")).join(b, F.col("other") == F.col("b.name"))
    found = _agreeing(a.join(b, F.expr("a.name = b.name AND a.player < b.player"))).unionByName(
        _agreeing(near(a, names.where("one < other"))))
    if not often.isEmpty():
        known = materialize(rows.join(often, "name", "left_semi").distinct())
        found = found.unionByName(_agreeing(near(known.alias("a"), names)))
        both = names.join(often.withColumnRenamed("name", "other"), "other", "left_semi")
        kinds = {"same_email": ("email", 0), "same_phone": ("phone", 0), "near_address": ("address", ADDRESS_EDITS)}
        for kind, (detail, edits) in kinds.items():
            found = found.unionByName(_sharing_pieces(known, both, detail, edits).select(
                "player_a", "player_b", *[F.lit(name == kind).alias(name) for name in kinds]))
    return found.groupBy("player_a", "player_b").agg(*[F.max(kind).alias(kind) for kind in ("same_email", "same_phone", "near_address")])


def ring_depths(pairs: DataFrame) -> DataFrame:
    """Per player of the pairs (player_a, player_b): partners, and core, the depth of the deepest ring it is in.

    A ring of strength k is a set of players who each have k partners in it. Everyone starts with
    the number of partners as estimate, and takes on the largest k for which k partners have an
    estimate of at least k, until nobody changes; what remains is the depth. Partners are counted by
    estimate before they meet, so a player with very many needs no more room than the estimates.
    """
    ends = [F.col("player_a"), F.col("player_b")]
    links = materialize(pairs.select(F.inline(F.array(*[
        F.struct(x.alias("player_id"), y.alias("partner")) for x, y in (ends, ends[::-1])]))).distinct())
    partners = links.groupBy("player_id").agg(F.count("*").alias("partners"))
    depths = materialize(partners.withColumn("core", F.col("partners")))
    before = None
    while True:
        total = depths.agg(F.sum("core")).first()[0]
        if total == before:  # estimates never rise
            return depths
        before = total
        levels = links.join(depths.select(F.col("player_id").alias("partner"), F.col("core").alias("level")), "partner").groupBy(
            "player_id", "level").agg(F.count("*").alias("n"))
        down = Window.partitionBy("player_id").orderBy(F.desc("level"))
        core = levels.withColumn("held", F.least("level", F.sum("n").over(down))).groupBy("player_id").agg(F.max("held").alias("core"))
        depths = materialize(depths.select("player_id", "partners", F.col("core").alias("last")).join(core, "player_id").select(
            "player_id", "partners", F.least("core", "last").alias("core")))


def linked_accounts_at_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked accounts that play at the same time or meet in a game."""
    return linked_players_at_play(read_entity(spark, tables_dir, "player", PLAYER), read_entity(spark, tables_dir, "game_event", EVENT))


def same_person_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that seem to belong to one person."""
    return accounts_of_one_person(read_entity(spark, tables_dir, "player", PLAYER))


def co_player_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep players sit in rings of players with ten or more games in common."""
    return ring_depths(players_meeting_often(read_entity(spark, tables_dir, "game_event", EVENT)))


LINKED_ACCOUNTS_AT_PLAY_SQL = r"""
WITH RECURSIVE m AS (SELECT DISTINCT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM player WHERE id IS NOT NULL),
l AS (SELECT DISTINCT a.id AS a, b.id AS b FROM m a JOIN m b ON a.email = b.email AND a.email <> '' AND a.id <> b.id),
linked AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM linked r JOIN l ON r.b = l.a),
used AS (SELECT * FROM game_event WHERE player_id IN (SELECT a FROM linked) AND event_time <> TIMESTAMP '1970-01-01 00:00:00'),
opened AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS opens
           FROM used WINDOW w AS (PARTITION BY player_id ORDER BY event_time)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY player_id ORDER BY event_time) AS session FROM opened),
s AS (SELECT player_id, min(event_time) AS t0, max(event_time) AS t1 FROM numbered GROUP BY player_id, session),
g AS (SELECT DISTINCT player_id, game_id FROM game_event WHERE player_id IN (SELECT a FROM linked) AND game_id IS NOT NULL),
o AS (SELECT a, b, count(*) AS n FROM linked JOIN s x ON x.player_id = a JOIN s y ON y.player_id = b
      WHERE a < b AND x.t0 <= y.t1 AND y.t0 <= x.t1 GROUP BY ALL),
h AS (SELECT a, b, count(*) AS n FROM linked JOIN g x ON x.player_id = a JOIN g y ON y.player_id = b AND x.game_id = y.game_id
      WHERE a < b GROUP BY ALL)
SELECT a AS player_a, b AS player_b, coalesce(o.n, 0) AS overlaps, coalesce(h.n, 0) AS shared_games FROM o FULL JOIN h USING (a, b)
"""

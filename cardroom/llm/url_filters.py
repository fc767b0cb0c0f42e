"""Decide from the URL alone whether a web page enters a corpus.

Rules set by hand come first: each names a host, which includes its subdomains, and the beginning
of a path, and the longest that fits decides. All other URLs are judged by **association rules**.
FP-growth mines which combinations of URL tokens are frequent among pages known to be good or bad;
a combination becomes a rule when enough pages hold it and enough of them are bad. The rules are
kept in an inverted index under their rarest token, so each URL meets only the rules it might
satisfy.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.sources.tables import read_table
from cardroom.storage import materialize

HOST_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
              "com/fr/": "allow", "com/de/": "block"}
LEAST_PAGES = 20
LEAST_SHARE = 0.001
LEAST_CONFIDENCE = 0.6
_BAD = "bad"  # tokens hold a colon, so this is none


def url_host(url: str) -> Column:
    """What follows the first `://`, in lower case (A-Z); empty if there is none or url is null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """What lies between the host and a query or fragment, with its leading slash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: str) -> Column:
    """Distinct tokens of a URL: dot-separated names of its host, words of its path and of the rest."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)", 1), F.lit(""))

    def words(kind: str, text: Column, between: str) -> Column:
        found = F.filter(F.split(text, between), lambda word: word != "")
        return F.transform(found, lambda word: F.concat(F.lit(kind), word))

    return F.array_distinct(F.concat(words("host:", url_host(url), r"\."), words("path:", url_path(url), "[^A-Za-z0-9-]+"),
                                     words("rest:", rest, "[^A-Za-z0-9=-]+")))


def fixed_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest of rules (`host/path` to verdict) that fits, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the last that fits decides
        rule_host, slash, rule_path = rule.partition("/")
        own = (F.col(host) == rule_host) | F.endswith(F.col(host), F.lit("." + rule_host))
        fits = F.when(own & F.startswith(F.col(path), F.lit(slash + rule_path)), F.lit(rule)).otherwise(fits)
    return fits


def mine_rules(judged: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE,
               least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations that mark bad pages, from judged (url, bad): tokens, rarest, confidence.

    A rule's tokens lie together in at least least_pages bad pages and least_share of all judged
    pages, and at least least_confidence of the pages that hold them are bad. Tokens that always
    occur in the same pages are mined as one, since their combinations would say nothing new.
    Rows without a url or verdict are ignored.
    """
    spark = judged.sparkSession
    known = materialize(judged.where("url IS NOT NULL AND bad IS NOT NULL").select(
        F.monotonically_increasing_id().alias("page"), "bad", url_tokens("url").alias("tokens")))
    pages = known.count()
    share = max(least_share, least_pages / max(pages, 1))
    if share > 1:  # too few pages for any rule
        return spark.createDataFrame([], "tokens array<string>, rarest string, confidence double")
    held = known.select("page", F.explode("tokens").alias("token"))
    frequent = held.groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("page")).alias("pages"), F.bit_xor(F.hash("page")).alias("check"))
    # At most (tokens of a URL) / share rows: only frequent tokens remain.
    together = materialize(frequent.where(F.col("n") >= share * pages).groupBy("n", "pages", "check").agg(
        F.sort_array(F.collect_set("token")).alias("tokens")).withColumn("item", F.col("tokens")[0]))
    mined = held.join(together.select(F.col("item").alias("token")), "token").groupBy("page").agg(
        F.collect_set("token").alias("found"))
    baskets = known.join(mined, "page").select(
        F.when(F.col("bad"), F.array_append("found", F.lit(_BAD))).otherwise(F.col("found")).alias("items"))
    # Support counts baskets; pages without any frequent token hold none.
    of_baskets = min(1.0, share * pages / max(baskets.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=of_baskets, minConfidence=least_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == _BAD).select(
        "antecedent", "confidence", F.explode("antecedent").alias("item"))
    return rules.join(together, "item").groupBy("antecedent").agg(
        F.flatten(F.collect_list("tokens")).alias("tokens"), F.min_by("item", F.struct("n", "item")).alias("rarest"),
        F.first("confidence").alias("confidence")).drop("antecedent")


def judge_urls(pages: DataFrame, rules: dict[str, str], mined: DataFrame) -> DataFrame:
    """pages with host, path, the fixed rule that fits, the verdict and `confidence`, that of the best mined rule.

    The verdict is the fixed rule's; without one it is `block` if a mined rule fits, else `allow`.
    A null url, or one without `://`, has an empty host and path and is allowed. Existing columns
    with these names are replaced; repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "confidence")]
    rows = pages.select(*kept, url_host("url").alias("host"), url_path("url").alias("path"))
    rows = rows.withColumn("rule", fixed_rule("host", "path", rules))
    open_urls = rows.where("rule IS NULL AND url IS NOT NULL").select("url").distinct()
    index = mined.select(F.col("rarest").alias("token"), F.col("tokens").alias("needs"), "confidence")
    met = open_urls.withColumn("tokens", url_tokens("url")).withColumn("token", F.explode("tokens")).join(index, "token")
    marked = met.where(F.size(F.array_except("needs", "tokens")) == 0).groupBy(F.col("url").alias("marked")).agg(
        F.max("confidence").alias("confidence"))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()),
                         F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow"))
    return rows.join(marked, rows["url"] == marked["marked"], "left").select(
        *kept, "host", "path", "rule", verdict.alias("verdict"), "confidence")


def filtered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page judged by its URL.

    The mined rules learn from the labels with the page's number: low quality or toxic is bad.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels")
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.col("quality") == 0, F.col("toxic") == 1)
    judged = pages.join(labels, pages["page_id"] == labels["doc_id"]).select("url", bad.alias("bad"))
    mined = materialize(mine_rules(judged))
    return judge_urls(pages, HOST_RULES, mined).select("page_id", "host", "path", "rule", "verdict", "confidence")

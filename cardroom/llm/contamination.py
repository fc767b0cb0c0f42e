"""Find benchmark items inside training documents, however long those are.

An item is contained in a document when at least the given share of its distinct word shingles
occur there. Whole documents and short items are too unlike in size for a MinHash of both, so
the search is **partitioned by item size**: an item of n shingles may miss m of them, and m + 1
with the smallest hashes are its signature. A document that contains the item holds at least one
of these, so no match is lost; any document that holds one is checked against all of the item's
shingles, as words.

Everything runs as DataFrame functions. Words are lower-cased runs of letters and digits, so
punctuation, case and line breaks do not hide an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.operators._names import temp_name
from cardroom.sources.tables import read_table
from cardroom.storage import materialize

SHINGLE_WORDS = 5
MIN_SHARE = 0.8


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles(text: str, width: int, hashed: bool) -> Column:
    """Every run of `width` words, as a 64-bit hash or as text; null when there are fewer words.

    The words are bound to a lambda variable, so that they are split once and not again for
    every run.
    """
    def runs(words: Column) -> Column:
        def run(i: Column) -> Column:
            parts = [F.get(words, i + k) for k in range(width)]
            return F.xxhash64(*parts) if hashed else F.concat_ws(" ", *parts)

        last = F.size(words) - width
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), run))

    return F.get(F.transform(F.array(_words(text)), runs), 0)


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    min_share: float = MIN_SHARE) -> DataFrame:
    """The pairs of a document and an item it contains.

    docs: doc_id, text; items: item_id, text; other columns are ignored. Returns doc_id, item_id,
    n_shingles (distinct in the item), n_found and containment (their ratio), once per pair of
    ids. Null texts and items shorter than a shingle match nothing.
    """
    key = temp_name(["doc_id", "text"], "row")
    asked = materialize(
        items.select("item_id", "text").distinct()
        .select("item_id", F.array_distinct(shingles("text", shingle_words, False)).alias("wanted"),
                F.array_sort(F.array_distinct(shingles("text", shingle_words, True))).alias("hashes"))
        .where("wanted IS NOT NULL").withColumn("item", F.xxhash64("item_id", "wanted")))
    may_miss = F.floor(F.size("hashes") * F.lit(1 - min_share) + 1e-9).cast("int")
    signatures = materialize(
        asked.select("item", F.explode(F.slice("hashes", 1, may_miss + 1)).alias("hash")).distinct())

    texts = docs.select("doc_id", "text").withColumn(key, F.xxhash64("text", "doc_id"))
    hashed = texts.select(key, F.explode(shingles("text", shingle_words, True)).alias("hash"))
    candidates = materialize(hashed.join(signatures, "hash").select(key, "item").distinct())

    own = F.array_distinct(shingles("text", shingle_words, False))
    checked = texts.join(candidates, key).join(asked.drop("hashes"), "item").select(
        "doc_id", "item_id", F.size("wanted").alias("n_shingles"),
        F.size(F.array_intersect("wanted", own)).alias("n_found"))
    share = F.col("n_found") / F.col("n_shingles")
    best = F.max_by(F.struct("n_shingles", "n_found", share.alias("containment")), share)
    return checked.where(share >= min_share).groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.*")


def remove_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                        min_share: float = MIN_SHARE) -> DataFrame:
    """The rows of docs whose text contains none of the items, whatever their doc_id.

    Rows are told apart by a number written with them.
    """
    key = temp_name(docs.columns, "row")
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()))
    found = contained_items(rows.select(F.col(key).alias("doc_id"), "text"), items, shingle_words, min_share)
    return rows.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

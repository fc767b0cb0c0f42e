"""Clean a corpus of documents and pack it for training, one stage after another.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept. All
but the last return the columns of documents; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.llm import contamination, packing, simhash, substrings, toxicity
from cardroom.sources.tables import read_table
from cardroom.storage import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs, model, "toxicity").where("toxicity < 0.5").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id."""
    return simhash.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go."""
    cut = substrings.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; the pieces hold their token ids."""
    return packing.pack_documents(docs, packing.default_tokenizer_file(), keep_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each returns is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs

"""Build sharded training data from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the shared
checkpoint directory and read back, so losing an executor recomputes at most part of one stage. The
stage's intermediate tables are then deleted.

All stages process the full text, pass extra columns through unchanged, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.frames import pack_rows, unpack_rows, word_count
from tillbook.llm.jobs import train_quality_model_from_folder, build_default_mix
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.sharding import assign_shards
from tillbook.llm.tables import read_table, read_texts
from tillbook.storage.scratch import (
    materialise,
    new_scratch_folder,
    tidy_scratch,
    write_parquet,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the classifier, including those with null or empty text."""
    return drop_low_quality(docs, train_quality_model_from_folder(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the smallest id per group.

    Null ids sort last, duplicate rows are kept once, and blank texts never match other documents.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts never match on either side, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target share of the word count.

    Null is treated as its own source, each row counts as a document, and documents without words are dropped.
    """
    sized_docs = materialise(
        pack_rows(
            docs,
            doc_id=F.col("doc_id"),
            source=F.col("source"),
            size=word_count("text"),
        )
    )
    return unpack_rows(build_default_mix(sized_docs).whole_documents())


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard. Null text counts as zero bytes; text over the byte limit gets its own shard."""
    return assign_shards(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training rows with their shard assignments."""
    docs = read_texts(spark, sf_dir)
    output_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with tidy_scratch():
            docs = write_parquet(stage(spark, docs, sf_dir), output_dir / name)
    return docs

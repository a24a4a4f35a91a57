"""Jobs that run each operator on its full table in an input folder and return a flat result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import measure_contamination
from tillbook.llm.extraction import extract_main_text
from tillbook.llm.frames import word_count
from tillbook.llm.languages import identify_languages, train_language_model
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.mixing import MixPlan, cyclic_weights, mix_sources
from tillbook.llm.near_duplicates import near_duplicates
from tillbook.llm.pii import find_pii
from tillbook.llm.pii_patterns import PATTERN_KINDS
from tillbook.llm.quality import QualityModel, score_quality, train_quality_model
from tillbook.llm.sharding import assign_shards, write_shards
from tillbook.llm.tables import read_table, read_texts
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.vocabularies import load_vocabulary
from tillbook.storage.scratch import materialise, resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
NEAR_MATCH_SLOP = 2
TOKEN_LIMIT = 1024


def build_default_mix(doc_sizes: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus word count, with source weights cycling 5, 2, 1 and at most two epochs."""
    return mix_sources(
        doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def train_quality_model_from_folder(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the documents and labels in ``folder``."""
    return train_quality_model(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def _format_spans(spans: Column, name: str) -> Column:
    """Format spans as comma-separated label:start:end entries, taking the label from the field ``name``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span[name], span["start"], span["end"])
        ),
        ",",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    doc_sizes = materialise(
        read_texts(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    return build_default_mix(doc_sizes).documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% word bigram similarity and flag the one to keep in each group."""
    return near_duplicates(read_texts(spark, data_dir), width=2)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license (null if none) and the spans of all its license notices."""
    best_match = F.get("licenses", 0)
    return scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["category"].alias("category"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        F.array_contains("licenses.category", "restricted").alias("restricted"),
        F.size("licenses").cast("long").alias("n_notices"),
        _format_spans(F.col("licenses"), "license").alias("notices"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a 1,024-token context window."""
    counts = count_tokens(read_texts(spark, data_dir), load_vocabulary(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its probability of being high quality, and whether to keep it."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    return score_quality(docs, train_quality_model_from_folder(spark, data_dir)).drop(
        "text"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated pattern matches."""
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return find_pii(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*PATTERN_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans, "kind").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with ten-word benchmark windows and summarize the matched items."""
    overlap = measure_contamination(
        read_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        slop=NEAR_MATCH_SLOP,
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shards to the new folder ``output_dir`` (a scratch folder by default) and return each document's shard."""
    folder = resolve_output_folder(spark, output_dir, "shards")
    sharded = write_shards(
        assign_shards(read_table(spark, data_dir, "documents")), folder.path
    )
    return sharded.select(
        "doc_id", "n_bytes", "shard", "depth", "shard_bytes", "oversized"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_texts(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    docs = read_texts(spark, data_dir).select(
        "doc_id", F.coalesce(is_held_out, F.lit(False)).alias("held_out"), "text"
    )
    return identify_languages(docs, model).drop("text")

"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns, recomputing `n_chars` where the text may have changed. See each stage's operator for how it
handles null, empty and very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from deedmart.datasets import read_table
from deedmart.llm import bpe, toxicity
from deedmart.llm.documents import temp_column_name, select_original_columns
from deedmart.llm.mixing import plan_mix, repeating_weights
from deedmart.llm.near_duplicates import drop_near_duplicates
from deedmart.llm.passages import remove_repeated_passages
from deedmart.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE, trained_lexicon
from deedmart.session import limit_arrow_batches
from deedmart.storage.scratch import CheckpointScope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in `sf_dir`. Null and empty texts are kept."""
    limit_arrow_batches(spark)
    score_col = temp_column_name("score")
    scored = toxicity.score_toxicity(
        docs, trained_lexicon(spark, docs, sf_dir), score_col
    )
    return scored.filter(col(score_col) < toxicity.THRESHOLD).drop(score_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest document id in each group. Texts without words are all kept."""
    limit_arrow_batches(spark)
    return select_original_columns(docs, drop_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each duplicate passage from all but its first document, and drop documents emptied as a result."""
    limit_arrow_batches(spark)
    passages_col = temp_column_name("passages")
    cleaned = remove_repeated_passages(docs, passages=passages_col)
    return select_original_columns(
        docs,
        _with_char_count(
            cleaned.filter((size(passages_col) == 0) | (col("text") != ""))
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights. A document keeps its id and appears once per epoch that includes it."""
    limit_arrow_batches(spark)
    return select_original_columns(
        docs,
        _with_char_count(plan_mix(docs, repeating_weights(SOURCE_WEIGHTS)).documents()),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token `ids`, the token count `n_tokens` and the `decoded` text."""
    limit_arrow_batches(spark)
    return bpe.encode(
        docs, bpe.WordBpe(bpe.tokenizer_path(TOKENIZER_FILE)), decoded=True
    )


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with CheckpointScope(spark) as checkpoints:
        for _, stage in STAGES:
            docs = checkpoints.supersede(docs, stage(spark, docs, sf_dir))
        return checkpoints.keep(docs)

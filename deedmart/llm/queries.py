"""Queries that run each operator with default parameters on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit, sha2

from deedmart.datasets import read_table
from deedmart.llm import bpe, fingerprints, toxicity
from deedmart.llm.columns import text_or_empty
from deedmart.llm.html_text import extract_main_text
from deedmart.llm.language_model import KatzModel
from deedmart.llm.mixing import plan_mix, repeating_weights
from deedmart.llm.near_duplicates import cluster_near_duplicates
from deedmart.llm.neighbours import nearest_neighbours
from deedmart.llm.passages import remove_repeated_passages, count_passage_words
from deedmart.llm.ring import lead_in_ring, build_id_ring
from deedmart.llm.sharding import assign_shards, stored_size

NUM_NEIGHBOURS = 20
NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def _assign_fold(num_folds: int) -> Column:
    """Hash each document id to one of `num_folds` folds for a train/holdout split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 of all embeddings by inner product."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, NUM_NEIGHBOURS
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz model trained with a 10% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(10) == 0
    model = KatzModel.fit(docs, where=~held_out)
    train_tokens = lit(model.estimator.tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    sharded = assign_shards(read_table(spark, sf_dir, "documents"), NUM_SHARDS)
    return sharded.select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    return plan_mix(
        read_table(spark, sf_dir, "documents"), repeating_weights(SOURCE_WEIGHTS)
    ).usage()


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def fingerprint_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's fingerprint similarity to the next document and to a copy with half the text replaced."""
    fingerprint = fingerprints.Syncmers().fingerprint
    edited_text_expr = (
        "concat(left(text, n_chars - n_chars div 2), left(next_text, n_chars div 2))"
    )
    return (
        build_id_ring(read_table(spark, sf_dir, "documents"))
        .withColumns(
            {
                "n_chars": length("text").cast("bigint"),
                "next_text": lead_in_ring("text"),
            }
        )
        .withColumn("edited_text", expr(edited_text_expr))
        .withColumn("edited_sha256", sha2("edited_text", 256))
        .withColumns(
            {"own": fingerprint(col("text")), "edited": fingerprint(col("edited_text"))}
        )
        .withColumn("next", lead_in_ring("own"))
        .filter("NOT lent")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            fingerprints.digest(col("own")).alias("fingerprint"),
            fingerprints.digest(col("edited")).alias("edited_fingerprint"),
            fingerprints.likeness(col("own"), col("edited")).alias("near_edited"),
            fingerprints.likeness(col("own"), col("next")).alias("near_next"),
        )
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document, returning the cleaned text and the removed spans."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        count_passage_words(col("passages")).alias("removed_words"),
        "passages",
        "text",
    )


def trained_lexicon(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labels of `docs`, with a 25% holdout."""
    return toxicity.learn_lexicon(
        docs, read_table(spark, sf_dir, "labels").filter(_assign_fold(4) != 2)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using `trained_lexicon`."""
    docs = read_table(spark, sf_dir, "documents")
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, trained_lexicon(spark, docs, sf_dir)).select(
        "doc_id",
        (_assign_fold(4) == 2).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer and return digests of the token ids and decoded text."""
    tokenizer = bpe.WordBpe(bpe.tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

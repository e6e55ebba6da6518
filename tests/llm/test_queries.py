"""Test the queries and pipeline on the sample tables against plain Python reference implementations."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from deedmart.llm import queries
from deedmart.llm.bpe import tokenizer_path
from deedmart.session import create_local_dataframe
from deedmart.storage.scratch import checkpointed
from tests.llm.corpus import (
    collect_by_id,
    edited,
    generate_words,
    uses_python_udf,
    split_words,
)
from tests.llm.test_near_duplicates import cluster_brute_force

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@cache
def column(folder, table, name):
    """Return a sample table column sorted by ID. IDs are zero-based row numbers."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0])[name].to_pylist()


@pytest.fixture
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_neighbours_have_high_recall(spark, sample_dir):
    embeddings = np.array(column(sample_dir, "embeddings", "embedding"))
    similarities = embeddings @ embeddings.T
    np.fill_diagonal(similarities, -np.inf)
    expected = {
        (query_id, int(vec_id))
        for query_id in range(0, len(embeddings), 20)
        for vec_id in np.argsort(-similarities[query_id])[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_language_model_beats_baseline_on_held_out_documents(spark, sample_dir, texts):
    rows = collect_by_id(queries.language_model_scores(spark, sample_dir))
    held_out = [
        doc_id
        for doc_id in range(len(texts))
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    assert sorted(doc_id for doc_id, row in rows.items() if row.held_out) == held_out
    assert rows[0].train_tokens == sum(
        len(split_words(texts[doc_id])) + 1 for doc_id in rows.keys() - held_out
    )
    assert (
        sum(rows[doc_id].base_score for doc_id in held_out)
        < sum(rows[doc_id].score for doc_id in held_out)
        < 0
    )


def test_shards_are_balanced_with_metadata_for_every_document(spark, sample_dir, texts):
    rows = collect_by_id(queries.document_shards(spark, sample_dir))
    shard_sizes = Counter()
    for doc_id, text in enumerate(texts):
        assert rows[doc_id][1:4] == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "bytes",
        )
        shard_sizes[rows[doc_id].shard] += rows[doc_id].size
    max_doc_size = max(row.size for row in rows.values())
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(8), shard_sizes.total() / 8), abs=max_doc_size
    )


def test_shard_checksums_are_computed_after_shuffle(spark, sample_dir):
    plan = (
        queries.document_shards(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "crc32(" in after_shuffle and "crc32(" not in before_shuffle


def test_source_mix_meets_every_target(spark, sample_dir, texts):
    rows = collect_by_id(queries.source_mix(spark, sample_dir))
    sampled_by_source = Counter()
    assert [rows[doc_id].size for doc_id in range(len(texts))] == [
        len(split_words(text)) for text in texts
    ]
    for row in rows.values():
        sampled_by_source[row.source] += row.taken
    assert sampled_by_source == pytest.approx(
        {row.source: row.target for row in rows.values()}, abs=256
    )


def test_page_texts_extracts_article_blocks(spark, sample_dir):
    pages = column(sample_dir, "pages", "html")
    rows = queries.page_texts(spark, sample_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (" ".join(block.split()) for block in re.split("<[^>]*>", article))
        assert row.text == html.unescape("\n\n".join(filter(None, blocks)))


def test_half_replaced_text_has_about_half_fingerprint_similarity(
    spark, sample_dir, texts
):
    result_df = queries.fingerprint_likeness(spark, sample_dir)
    rows = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        half = len(text) // 2
        edited_text = text[: len(text) - half] + texts[(doc_id + 1) % len(texts)][:half]
        assert rows[doc_id][1:3] == (len(text), sha256(edited_text.encode()))
    assert len({row.fingerprint for row in rows.values()}) == len(
        {tuple(text.split()) for text in texts}
    )
    assert 0.25 < np.median([row.near_edited for row in rows.values()]) < 0.5
    assert np.mean([row.near_next for row in rows.values()]) < 0.02
    assert not uses_python_udf(result_df)


def test_passage_deduplication_empties_duplicates_and_keeps_originals(
    spark, sample_dir, texts
):
    rows = collect_by_id(queries.deduplicated_passages(spark, sample_dir))
    for doc_id, text in enumerate(texts):
        assert (
            len(split_words(rows[doc_id].text))
            == len(split_words(text)) - rows[doc_id].removed_words
        )
        if len(split_words(text)) >= 50 and texts.index(text) < doc_id:
            assert rows[doc_id].text == ""
    assert sum(
        rows[doc_id].text == text for doc_id, text in enumerate(texts)
    ) > 0.7 * len(texts)


def test_toxicity_predictions_match_most_held_out_labels(spark, sample_dir):
    rows = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    labels = zip(
        column(sample_dir, "labels", "doc_id"),
        column(sample_dir, "labels", "toxic"),
        strict=True,
    )
    confusion_matrix = Counter(
        (toxic, rows[doc_id].predicted)
        for doc_id, toxic in labels
        if rows[doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]
    )


def test_near_duplicate_groups_match_brute_force(spark, sample_dir, texts):
    assert collect_by_id(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == cluster_brute_force(texts)


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    rows = collect_by_id(queries.token_digests(spark, sample_dir))
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[doc_id][1:] == (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(decoded.encode()),
        )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    original = generate_words(300, 1)
    unique = generate_words(200, 2)
    # The insults are synthetic test data.
    words_by_id = {
        1: original,
        2: edited(original, {7}),
        3: unique + original[100:180],
        4: ["you", "1d10t", "moron"],
        5: [],
    }
    rows = [
        (doc_id, " ".join(words), None, "web", 0)
        for doc_id, words in words_by_id.items()
    ]
    docs_df = create_local_dataframe(
        spark,
        [*rows, rows[0], (6, None, None, None, None), (None, "no id", "en", "web", 5)],
        DOCUMENT_SCHEMA,
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("score", "kept", "passages", "size", "a.b")}
    )
    create_local_dataframe(spark, [], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = checkpointed(result_df)
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 5, 6],
        [0, 1, 3, 5, 6],
        [0, 1, 3, 5, 6],
        [1, 3],
    ]
    assert {
        row.doc_id: (row.text.split(), row.n_chars == len(row.text))
        for row in docs_df.collect()
    } == {
        1: (original, True),
        3: (unique, True),
    }
    assert all(
        row.n_tokens == len(row.ids) > 0
        for row in corpus_pipeline.tokenize(spark, docs_df, "").collect()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENT_SCHEMA),
        ("labels", "doc_id bigint, toxic int"),
    ):
        create_local_dataframe(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

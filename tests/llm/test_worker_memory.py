"""Python worker memory usage stays bounded regardless of text and word length."""

import mmap
import tracemalloc
from pathlib import Path

import pyarrow as pa

from corpus_pipeline import cut_repeated_passages, tokenize
from deedmart.llm.bpe import WordBpe, tokenizer_path
from deedmart.llm.memory import releasing_memory
from deedmart.llm.near_duplicates import cluster_near_duplicates
from deedmart.llm.queries import TOKENIZER_FILE
from deedmart.llm.words import rebatch_by_size
from deedmart.session import ARROW_BATCH_BYTES
from deedmart.storage.scratch import CheckpointScope
from tests.builders import recorded_writes
from tests.llm.corpus import documents


def test_encoder_cache_respects_byte_limit_and_eviction_preserves_token_ids():
    tokenizer = WordBpe(tokenizer_path(TOKENIZER_FILE))
    text = " ".join(f"again {i:040d}" for i in range(3000))
    expected = tokenizer.encoder(text)
    encode = tokenizer.new_encoder(cache_bytes=100_000)
    tracemalloc.start()
    try:
        assert encode(text) == expected
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 100_000


def test_stage_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    spark.conf.unset(ARROW_BATCH_BYTES)
    docs_df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )
    tokenize(spark, docs_df, "")
    batch_sizes = [
        size for (size,) in docs_df.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert max(batch_sizes) < 11_000_000 and sum(batch_sizes) > 30_000_000


def test_rebatching_is_independent_of_input_batch_size():
    texts = ["x" * (i % 40) for i in range(500)]
    full_batch = pa.record_batch({"text": texts})
    expected = [
        batch["text"].to_pylist() for batch in rebatch_by_size([full_batch], 300)
    ]
    batches = [
        full_batch.slice(0, 0),
        *(full_batch.slice(start, 7) for start in range(0, 500, 7)),
    ]
    assert [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, 300)
    ] == expected
    assert sum(expected, []) == texts and all(
        len("".join(batch_texts[:-1])) < 300 for batch_texts in expected
    )


def test_task_releases_freed_memory_to_os():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def task(_):
        allocations = [
            (b"x" * size, pa.repeat(size, size // 8)) for size in range(50_000, 52_000)
        ]
        yield get_rss_bytes(), allocations[-1]

    ((peak_rss, _),) = releasing_memory(task)(iter(()))
    assert get_rss_bytes() < peak_rss - 150_000_000


def test_bucket_keys_are_not_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(CheckpointScope, "release", lambda *dfs: None)
    text = " ".join(f"w{i}" for i in range(100))
    with recorded_writes() as writes:
        clusters_df = cluster_near_duplicates(
            documents(spark, [text, f"{text} more", "another text"])
        )
    (shared_keys_df,) = (
        write.rows for write in writes if write.rows.columns == ["key", "count"]
    )
    before_shuffle = (
        shared_keys_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("Exchange")[2]
    )
    assert "MapInArrow" in before_shuffle and "Aggregate" not in before_shuffle
    assert {row["count"] for row in shared_keys_df.collect()} == {
        2
    } and clusters_df.filter("kept").count() == 2


def test_passage_removal_and_empty_text_filter_use_one_python_worker(spark):
    text = " ".join(f"w{i}" for i in range(100))
    cleaned_df = cut_repeated_passages(
        spark, documents(spark, [text, text, f"{text} more"]), ""
    )
    assert (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert sorted(row.text for row in cleaned_df.collect()) == ["more", text]

"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

import random
import re
import string

from deedmart.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts):
    """Build a multi-partition DataFrame from (id, text) pairs or plain texts, which use their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def generate_words(count, seed, vocabulary=100_000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(words, places, mark="edit"):
    """Return a copy of `words` with the words at the indices in `places` replaced."""
    return [
        f"{mark}{index}" if index in places else word
        for index, word in enumerate(words)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )

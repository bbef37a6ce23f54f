"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

_SYLLABLES = [
    "an",
    "ber",
    "ci",
    "dö",
    "el",
    "fu",
    "gra",
    "hé",
    "in",
    "jo",
    "ka",
    "lu",
    "mi",
    "ño",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  words \n",
    "It's 12345, isn't it?  We'll see...\n\n\tYes!!\r\n",
    "no\u00a0break \u00a0and \u2003wide\u3000spaces \u0085next \x1c\x1fseparators \x00nul",
    "漢字とかな 🙂🙂 é Ωμέγα ſ İ",
    "<|endoftext|> stays text",
    "=" * 700 + " " * 300 + "o" * 900,
]


def generate_text(seed, num_words):
    """Generate a text of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def embeddings(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(vec_id, embedding, label)`` tuples."""
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' output and temporary columns."""
    names = """spans spans_key fields row number key fingerprint count kept score n_words removed
               component_id node length start tokens words toxic weight vector block _salt"""
    return df.withColumns({name: lit("mine") for name in names.split()})


def collect_multiset(df, *columns):
    """Collect the selected columns as a multiset of tuples."""
    return Counter(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )

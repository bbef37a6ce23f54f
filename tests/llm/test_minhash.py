import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.brute_force import find_component_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_multiset,
    with_conflicting_columns,
)
from wakeline.llm.components import connected_components
from wakeline.llm.minhash import (
    BLOCK_BYTES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wakeline.llm.shingles import MinHashSettings
from wakeline.operators import balance


def groups_by_brute_force(rows, shingle_size, threshold_pct):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1))
        return {tuple(words[i : i + shingle_size]) for i in starts if words}

    shingled_docs = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingled_docs if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    component_ids = find_component_ids(
        [doc_id for doc_id, _ in docs_with_id], edges
    ) | {None: None}
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingled_docs
    )


def corpus():
    base = generate_text(1, 150)
    edit_chain = [generate_text(2, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    unique_words = [f"w{i}" for i in range(102)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[replace_random_words(base, i, i % 7) for i in range(70)],
        *edit_chain,
        *[generate_text(100 + i, 40) for i in range(20)],
        " ".join(unique_words),
        " ".join(unique_words[:87]),
        " ".join(unique_words[16:]),
        "Two WORDS",
        "ÉCOLE",
        "école",
        generate_text(3, 60_000),
        replace_random_words(generate_text(3, 60_000), 1, 50),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (None, base),
        (900, "again"),
        (900, "again"),
        (900, edit_chain[0]),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "block_bytes"),
    [(3, 85, BLOCK_BYTES), (3, 85, 6000), (5, 80, 20_000)],
)
def test_near_duplicate_groups_match_brute_force(spark, size, percent, block_bytes):
    rows = [
        row
        for row in corpus()
        if block_bytes == BLOCK_BYTES or len(row[1] or "") < 5000
    ]
    settings = MinHashSettings(size, percent / 100)
    result_df = find_near_duplicate_groups(
        documents(spark, rows), settings, block_bytes
    )
    assert collect_multiset(result_df, "*") == groups_by_brute_force(
        rows, size, percent
    )


def test_dedup_keeps_one_row_per_group_and_preserves_schema_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(balance, "BROADCAST_LIMIT_BYTES", -1)
    base = generate_text(1, 200)
    rows = [
        (3, base),
        (2, replace_random_words(base, 1, 1)),
        (5, None),
        (6, None),
        (7, "b"),
        (7, "a"),
    ]
    rows.append((None, base))
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "1 as first", "*"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [*rows[1:4], *rows[5:]]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(400, leaf) for leaf in range(300, 500)],
        *[(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)],
    ]
    result_df = connected_components(
        spark.createDataFrame([*edges * 2, (None, 5)], "a long, b long")
    )
    expected = find_component_ids(range(900), edges).items()
    assert collect_multiset(result_df, "*") == Counter(
        (node, label) for node, label in expected if label < node
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_bounds_false_negative_rate(similarity):
    settings = MinHashSettings(similarity=similarity)
    band_rows = settings.band_rows
    assert (1 - similarity**band_rows) ** (
        settings.hashes // band_rows
    ) <= settings.miss_rate
    assert similarity - 0.15 < settings.min_agreement / settings.hashes <= similarity

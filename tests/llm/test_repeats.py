import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import dedup_bytes_by_brute_force, dedup_words_by_brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_multiset,
    with_conflicting_columns,
)
from wakeline.llm.minimisers import find_frequent_ngrams, iter_minimiser_runs
from wakeline.llm.repeats import SkewSettings
from wakeline.llm.substring_dedup import remove_repeated_passages
from wakeline.llm.suffix_dedup import remove_repeated_bytes
from wakeline.llm.suffix_sort import sort_suffixes

# Limits low enough to exercise salting, witness carry-over, bucket overflow and additional passes.
SMALL_SKEW_SETTINGS = SkewSettings(frequent_count=8, salts=64, task_windows=24)


def make_skewed_corpus():
    passage = generate_text(1, 70)
    base = generate_text(2, 300)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(10 + i, 60)} {passage}\n{generate_text(90 + i, i)}"
            for i in range(30)
        ],
        *[replace_random_words(base, i, i % 4) for i in range(25)],
        *[" ".join(rng.choices("01", [30, 1], k=400)) for _ in range(6)],
        "ha " * 900,
        "so " + "ha " * 260,
        " ".join([generate_text(4, 80)] * 3),
        passage.replace(" ", "\t \n"),
        passage.upper(),
        f"{generate_text(5, 40_000)} {base}",
    ]
    duplicate_text = generate_text(6, 90)
    id_edge_cases = [
        (500, duplicate_text),
        (500, duplicate_text),
        (500, generate_text(7, 60)),
        (None, base),
        (None, generate_text(8, 90)),
    ]
    return [*enumerate(texts), *id_edge_cases, (-7, generate_text(5, 120))]


@pytest.mark.parametrize(
    ("window", "balance"),
    [(50, SkewSettings()), (50, SMALL_SKEW_SETTINGS), (3, SkewSettings())],
)
def test_passage_dedup_matches_brute_force(spark, window, balance):
    rows = make_skewed_corpus()
    deduped_df = remove_repeated_passages(documents(spark, rows), window, balance)
    assert deduped_df.filter("text is null").count() == 1
    result = deduped_df.fillna("", "text").collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(r.text.encode().split()))
        for r in result
    ]
    assert Counter(actual) == Counter(dedup_words_by_brute_force(rows, window))


@pytest.mark.parametrize(
    ("window", "balance"),
    [(400, SkewSettings()), (100, SMALL_SKEW_SETTINGS), (20, SkewSettings())],
)
def test_byte_dedup_matches_brute_force(spark, window, balance):
    rows = make_skewed_corpus()
    deduped_df = remove_repeated_bytes(documents(spark, rows), window, balance)
    actual_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept"
    )
    assert collect_multiset(actual_df, "*") == Counter(
        dedup_bytes_by_brute_force(rows, window)
    )


def test_preserves_whitespace_and_other_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "b c d"), (2, " a\tb c  d\n\ne\nf ")])
    )
    row = remove_repeated_passages(docs, 3).filter("doc_id = 2").first()
    assert (row.text, row.n_words, [tuple(span) for span in row.removed]) == (
        " a\te\nf ",
        6,
        [(1, 4)],
    )
    assert row.spans == row.spans_key == row.fields == row["_salt"] == "mine"
    assert remove_repeated_bytes(docs, 4).filter("doc_id = 1").first().kept == b"d"


def test_filtering_result_does_not_evaluate_udf_twice(spark, capsys):
    remove_repeated_passages(documents(spark, [(1, "a b")])).filter(
        "n_removed = 0"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_frequent_ngrams_do_not_cause_bucket_skew(spark):
    texts = [
        f"{generate_text(i, 20)} {generate_text(-1, 8)} {generate_text(1000 + i, 20)}"
        for i in range(2, 302)
    ]
    docs = documents(spark, enumerate(texts)).selectExpr("cast(text as binary)")
    frequent_ngrams = find_frequent_ngrams(
        docs,
        lambda values: np.frombuffer(b"".join(values.to_pylist()), np.uint8),
        12,
        50,
    )
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *[len(text.encode()) for text in texts]])

    def get_max_bucket_size(frequent_mask):
        run_batches = iter_minimiser_runs(data, offsets, 100, 12, frequent_mask)
        return max(
            Counter(key for batch in run_batches for key in batch.minimiser).values()
        )

    assert (
        get_max_bucket_size(frequent_ngrams)
        < 60
        < get_max_bucket_size(np.zeros_like(frequent_ngrams))
    )


def test_repetitive_texts_yield_one_minimiser_run_each():
    symbols = np.zeros(3000, np.uint64)
    frequent_mask = np.zeros(1 << 22, bool)
    [runs] = iter_minimiser_runs(
        symbols, np.array([0, 990, 1000, 3000]), 50, 6, frequent_mask, False
    )
    assert (runs.start.tolist(), runs.stop.tolist()) == ([0, 1000], [990, 3000])


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=12), min_size=1, max_size=9),
        min_size=1,
        max_size=3,
    ),
    st.sampled_from([251, (1 << 31) - 1]),
)
def test_suffix_sort_is_exact_despite_hash_collisions(groups, modulus):
    strings = [text.encode() for group in groups for text in group]
    lengths = np.array([len(text) for text in strings])
    data = np.frombuffer(b"".join(strings) + b"$", np.uint8)
    group_sizes = np.array([len(group) for group in groups])
    order, _ = sort_suffixes(
        data, np.cumsum(lengths) - lengths, lengths, group_sizes, modulus
    )
    assert [strings[i].decode() for i in order] == [
        t for group in groups for t in sorted(group)
    ]

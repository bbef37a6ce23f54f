import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.brute_force import (
    best_fit_bin_loads,
    load_huggingface_encoder,
    load_tiktoken_encoder,
    unpack_tokens,
    vocabulary_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm import word_cache
from wakeline.llm.best_fit import best_fit_runs
from wakeline.llm.bpe import BytePairCodec
from wakeline.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from wakeline.llm.plane_format import PlaneReader, PlaneWriter
from wakeline.llm.token_files import read_token_files, write_token_files
from wakeline.llm.tokens import encode_text
from wakeline.llm.word_cache import WordCache

_TEXT_FRAGMENTS = [
    *" \n\t.,'!?=-0159",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "é",
    "\u00a0",
    "\u2003",
    "漢",
    "🙂",
]


def jumble(seed):
    rng = random.Random(seed)
    return "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(40)))


def texts():
    unicode_chars = "".join(
        map(chr, [*range(0x530), *range(0x2000, 0x2100), *range(0x3000, 0x3100)])
    )
    return [
        *EDGE_CASE_TEXTS,
        unicode_chars,
        " ".join(unicode_chars),
        generate_text(1, 400_000),
        *map(jumble, range(1500)),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_prefix_bpe_matches_tiktoken_and_round_trips(spark, name):
    codec = BytePairCodec(spark, vocabulary_path(name))
    encode = load_tiktoken_encoder(name)
    encoded_df = documents(spark, enumerate(texts())).withColumn(
        "ids", codec.encode("text")
    )
    for row in (
        encoded_df.withColumn("decoded", codec.decode("ids")).toArrow().to_pylist()
    ):
        assert row["ids"] == encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_pretokenization_matches_tiktoken_across_unicode_blocks(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x40000, 13)]
    # The apostrophe is grouped with a preceding symbol, but starts the suffix after a letter or digit.
    words = [f"{chr(code_point)}'s" for code_point in code_points]
    rows = [(i, " ".join(words[i::100])) for i in range(100)]
    encode = load_tiktoken_encoder("byte_bpe_50k.tiktoken")
    encoded_df = documents(spark, rows).select(
        "text", BytePairCodec(spark).encode("text")
    )
    assert all(ids == encode(text) for text, ids in encoded_df.collect())


def test_replace_and_append_match_full_reencoding(spark):
    codec = BytePairCodec(spark)
    encode = load_tiktoken_encoder("byte_bpe_50k.tiktoken")
    edits = []
    for i in range(1500):
        prefix, removed, suffix, inserted = (
            jumble(4 * i + part)[: (i + part) % 23] for part in range(4)
        )
        byte_offsets = accumulate(len(part.encode()) for part in (prefix, removed))
        edits.append(
            (
                prefix + removed + suffix,
                *byte_offsets,
                inserted,
                prefix + inserted + suffix,
            )
        )
    edits_df = spark.createDataFrame(edits, ["old", "start", "stop", "new", "result"])
    ids = codec.encode("old")
    edited_columns = {
        "replaced": codec.replace(ids, col("start"), col("stop"), "new"),
        "appended": codec.append(ids, "new"),
    }
    for row in edits_df.withColumns(edited_columns).collect():
        assert (row.replaced, row.appended) == (
            encode(row.result),
            encode(row.old + row.new),
        )


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    decoded = df.select(BytePairCodec(spark).decode("ids")).collect()
    assert [bytes(row[0]) for row in decoded] == [b"", b"", b"ab"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, name):
    encode = load_huggingface_encoder(name)
    docs_df = documents(spark, enumerate(texts()))
    for text, tokens in docs_df.select(
        "text", encode_text("text", 7, vocabulary_path(name))
    ).collect():
        assert unpack_tokens(tokens) == [*encode(text), 7]


def test_word_cache_encodes_correctly_after_eviction(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 3000)
    cache = WordCache(
        lambda words: [np.array(list(word), "<u4").tobytes() for word in words]
    )
    for seed in range(20):
        text = generate_text(seed, 200).encode()
        assert cache.encode(pa.array([text]))[0].tolist() == list(text)


def test_invalid_utf8_is_encoded_as_the_replacement_character(spark):
    # Deliberately corrupted for the test.
    invalid_utf8 = b"some \xff words \xc3 and m\xe2\x82re"
    docs_df = spark.createDataFrame([[invalid_utf8]], "raw binary").selectExpr(
        "string(raw) as text"
    )
    tokens, ids = docs_df.select(
        encode_text("text", 7), BytePairCodec(spark).encode("text")
    ).first()
    assert (
        unpack_tokens(tokens)[:-1]
        == ids
        == load_huggingface_encoder()(invalid_utf8.decode(errors="replace"))
    )


@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 40))
def test_best_fit_runs_match_per_item_packing(lengths, capacity):
    runs = list(best_fit_runs(Counter(lengths), capacity))
    bin_loads = Counter()
    for item, length in enumerate(sorted(lengths, reverse=True)):
        run = max(run for run in runs if run.first_item <= item)
        bin_offset, item_offset = divmod(item - run.first_item, run.per_bin)
        assert (
            bin_loads[run.first_bin + bin_offset] == run.offset + item_offset * length
        )
        bin_loads[run.first_bin + bin_offset] += length
    assert sorted(bin_loads.values()) == best_fit_bin_loads(lengths, capacity)


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**9 + length**3 for length in range(1, 1025)}
    assert len(list(best_fit_runs(counts, 1024))) < 10_000


def make_edge_case_corpus():
    boundary_texts = [" a" * count for count in (63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(1, 9000),
        *[generate_text(i, i % 37) for i in range(200)],
    ]
    return [*enumerate(texts), (None, "no id"), (1000, "twice"), (1000, "twice")]


def test_packing_preserves_tokens_and_matches_best_fit_decreasing(spark):
    rows = make_edge_case_corpus()
    encode = load_huggingface_encoder()
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, rows)), 64, end_id=2
    )
    packed_df = pack_chunks(
        chunks_df.withColumns({"row": lit(1), "offset": lit("mine")}), 64
    )
    packed_rows, expected = packed_df.collect(), []
    for doc_id, text in rows:
        ids = [*encode(text), 2]
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for chunk_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, chunk_index, start, stop - start, *ids[start:stop])
            )
    actual = [
        (r.doc_id, r.piece, r.start, r.length, *unpack_tokens(r.tokens))
        for r in packed_rows
    ]
    assert Counter(actual) == Counter(expected)

    sequences = {
        r.sequence_id: unpack_tokens(r.tokens)
        for r in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert sequences[row.sequence_id][row.offset :][: row.length] == unpack_tokens(
            row.tokens
        )
    assert sorted(map(len, sequences.values())) == best_fit_bin_loads(
        [r.length for r in packed_rows], 64
    )


def test_token_files_round_trip_in_order(spark, tmp_path):
    rows = make_edge_case_corpus()
    encode = load_huggingface_encoder()
    output_dir = str(tmp_path / "tokens")
    docs_df = with_conflicting_columns(documents(spark, rows))
    write_token_files(docs_df, output_dir, end_id=0, block_ids=500)
    # Simulate a partial file left by a task attempt whose executor was lost.
    (tmp_path / "tokens" / "shards" / "000000-lost.planes").write_bytes(b"half a file")
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    expected = [(doc_id, [*encode(text), 0]) for doc_id, text in sorted_rows]
    assert [(row.doc_id, unpack_tokens(row.tokens)) for row in stored_rows] == expected
    assert [r.start for r in stored_rows] == [
        0,
        *accumulate(r.n_tokens for r in stored_rows),
    ][:-1]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, end_id=0)


def test_plane_files_support_compression_seeking_and_corruption_detection():
    ids = np.random.default_rng(0).integers(50_000, size=10_000).astype("<u4")
    ids[77] = 2**32 - 1
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, 4096)
    writer.write(ids.tobytes())
    writer.finish()
    content = sink.getvalue().to_pybytes()
    assert len(content) < 0.52 * ids.nbytes
    assert (
        PlaneReader(pa.BufferReader(content)).read(70, 9000) == ids[70:9070].tobytes()
    )
    # Deliberately truncate and corrupt the file.
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(content[:99] + b"??" + content[101:])).read(0, 1)


def test_empty_tables(spark, tmp_path):
    docs_df = documents(spark, [])
    codec = BytePairCodec(spark)
    assert docs_df.select(codec.decode(codec.encode("text"))).collect() == []
    assert pack_chunks(chunk_documents(docs_df, 64, 2), 64).collect() == []
    write_token_files(docs_df, str(tmp_path), end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []

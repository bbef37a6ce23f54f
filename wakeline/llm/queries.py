"""Named queries over a directory of ``documents``, ``labels`` and ``embeddings`` tables.

Each query applies one operator to a whole table and returns digests instead of text and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wakeline.llm.bpe import BytePairCodec
from wakeline.llm.columns import text_bytes, with_struct_fields
from wakeline.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    find_near_duplicate_embeddings,
)
from wakeline.llm.minhash import find_near_duplicate_groups
from wakeline.llm.packing import chunk_documents, pack_chunks
from wakeline.llm.secret_scan import PATTERNS, find_secret_spans
from wakeline.llm.shingles import MinHashSettings
from wakeline.llm.substring_dedup import remove_repeated_passages
from wakeline.llm.suffix_dedup import remove_repeated_bytes
from wakeline.llm.token_files import read_token_files, write_token_files
from wakeline.llm.top_k import build_index, search
from wakeline.llm.toxicity import ToxicityModel
from wakeline.llm.toxicity_training import train_toxicity
from wakeline.operators.balance import spread
from wakeline.sources.files import join
from wakeline.sources.workspace import new_scratch_path

SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(join(tables_dir, f"{name}.parquet"))


def fit_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train on the labelled documents, excluding the 20% held out for evaluation."""
    labels = read_corpus_table(spark, tables_dir, "labels").filter(~_is_held_out())
    return train_toxicity(_read_documents(spark, tables_dir), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = fit_toxicity_model(spark, tables_dir).classify(
        _read_documents(spark, tables_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, then decode the token ids."""
    encoded = with_struct_fields(
        _read_documents(spark, tables_dir), BytePairCodec(spark).round_trip("text")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit decreasing."""
    chunks = chunk_documents(
        _read_documents(spark, tables_dir), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return pack_chunks(checksummed, SEQUENCE_TOKENS)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label (cosine similarity >= 0.93)."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    groups = find_near_duplicate_embeddings(
        embeddings, EmbeddingDedupSettings(min_cosine=0.93)
    )
    return groups.rows.withColumn(
        "measured_recall", lit(groups.measured_recall).cast("double")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, tables_dir), window_words=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(text_bytes(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every occurrence of duplicated substrings of 400 or more bytes."""
    return remove_repeated_bytes(
        _read_documents(spark, tables_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count plaintext secrets per document and list all findings, including encoded ones."""
    findings = _read_documents(spark, tables_dir).select(
        "doc_id", find_secret_spans("text").alias("found")
    )
    plaintext_spans = F.filter("found", lambda span: span.depth == 0)

    def count_secrets(kind: str) -> Column:
        return size(F.filter(plaintext_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.stop)
        )
        return array_join(entries, ",")

    return findings.select(
        "doc_id",
        *[count_secrets(kind).alias(f"n_{kind}") for kind in PATTERNS],
        sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def nearest_by_inner_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantised inner product."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10)


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to binary token files, read them back and summarise each document."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, tables_dir, "documents"), output_dir, end_id=0
    )
    reloaded = read_token_files(spark, output_dir)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.85 on three-word shingles)."""
    settings = MinHashSettings(shingle_words=3, similarity=0.85)
    return find_near_duplicate_groups(_read_documents(spark, tables_dir), settings)


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)

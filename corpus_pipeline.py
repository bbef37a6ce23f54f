"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve their input columns. Each stage's output is materialized before the
next stage reads it, so losing an executor recomputes at most part of one stage. See each stage's
operator for how it handles null, empty, long and duplicate texts, null ids and empty tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, crc32, length, lit, struct, xxhash64

from wakeline.llm.columns import unique_column_name
from wakeline.llm.minhash import drop_near_duplicates
from wakeline.llm.packing import chunk_documents, pack_chunks
from wakeline.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    fit_toxicity_model,
    read_corpus_table,
)
from wakeline.llm.secret_scan import redact_secrets
from wakeline.llm.shingles import MinHashSettings
from wakeline.llm.substring_dedup import remove_repeated_passages
from wakeline.operators.balance import spread
from wakeline.session import create_cluster_session, create_local_session
from wakeline.sources.files import join
from wakeline.sources.stored import StoredTable
from wakeline.sources.workspace import freeing_scratch, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return fit_toxicity_model(spark, sf_dir).drop_toxic(spread(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, MinHashSettings(shingle_words=5, similarity=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents emptied as a result."""
    struct_name = unique_column_name(docs, "row")
    # Nest the input columns in a struct to avoid name collisions with columns the operator adds.
    input_struct = struct("*").withField("text", lit("")).alias(struct_name)
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", input_struct))
    filtered_df = deduped_df.filter("n_removed = 0 or n_removed < n_words")
    restored_df = filtered_df.select(
        col(struct_name).withField("text", col("text")).alias(struct_name)
    )
    return _recounted(restored_df.select(f"{struct_name}.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets without dropping any documents."""
    return _recounted(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    packed_df = pack_chunks(
        chunk_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID), SEQUENCE_TOKENS
    )
    return packed_df.withColumn("ids_crc32", crc32("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result is valid until the application ends."""
    *_, packed_df = write_stages(
        spark, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return packed_df


def write_stages(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each stage to a ``StoredTable`` under ``output_dir`` and return the outputs by name.

    Each table records its lineage, so a rerun resumes after the last completed stage. The pipeline
    restarts from the first stage if any ``documents`` or ``labels`` file has changed.
    """
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    lineage = [_recompute_n_chars(docs), _recompute_n_chars(labels)]
    results = {}
    for name, stage in STAGES:
        table = StoredTable(spark, join(output_dir, name))
        if table.notes.get("made_from") != lineage:
            with freeing_scratch(spark):
                table.replace(stage(spark, docs, sf_dir), made_from=lineage)
        docs = results[name] = table.read()
        lineage = table.parts
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    args = parser.parse_args(argv)
    spark = create_local_session(args.cores) if args.cores else create_cluster_session()
    for name, df in write_stages(spark, args.tables_dir, args.output_dir).items():
        print(f"{name}: {df.count()} rows")


def _recompute_n_chars(df: DataFrame) -> int | None:
    """Fingerprint a table's file paths, sizes and modification times. Reads no data columns."""
    metadata = df.metadataColumn("_metadata")
    files_df = df.select(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    ).distinct()
    return files_df.agg(bit_xor(xxhash64("*"))).first()[0]


def _recounted(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()

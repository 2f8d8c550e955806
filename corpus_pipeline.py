"""Build training sequences from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets and pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, including extra ones.

Null texts are treated as empty but remain null. Null and empty texts are duplicates of each other, so only one reaches
the last stage, where it becomes a single end token. Duplicate rows are reduced to one, and deduplication drops a null
id in favor of a non-null one only when the documents are duplicates. Empty input produces empty output. Texts are never
truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from rillwork.llm.decontamination import drop_contaminated
from rillwork.llm.packing import pack_documents
from rillwork.llm.queries import read_table, toxicity_model
from rillwork.llm.secrets import redact_secrets
from rillwork.llm.simhash import drop_near_duplicates
from rillwork.llm.texts import repartition_small_input, unique_column_name
from rillwork.llm.toxicity import drop_toxic
from rillwork.session import get_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labeled documents in ``sf_dir``."""
    return drop_toxic(repartition_small_input(docs), toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(
        repartition_small_input(docs), shingle_words=3, max_distance=2
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in ``sf_dir``."""
    return drop_contaminated(
        repartition_small_input(docs), read_table(spark, sf_dir, "benchmark")
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified texts. No documents are dropped."""
    original_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_col, col("text")))
    if "n_chars" in docs.columns:
        is_changed = col("text") != col(original_col)
        redacted_df = redacted_df.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return redacted_df.drop(original_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment with its token ids and their checksum."""
    return pack_documents(
        repartition_small_input(docs), end_id=0, length=1024
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    options = parser.parse_args()
    run(get_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()

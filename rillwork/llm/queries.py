"""One report per operator, over a folder with the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each report applies its operator to a full table. Large outputs such as token ids and spans are reduced to digests so
that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rillwork.llm.decontamination import mark_contamination
from rillwork.llm.language_model import score_texts, train_language_model
from rillwork.llm.packing import pack_documents
from rillwork.llm.quality import evaluate_quality
from rillwork.llm.secrets import PATTERN_KINDS, scan_secrets
from rillwork.llm.simhash import near_duplicate_groups
from rillwork.llm.texts import repartition_small_input, limit_arrow_batch_size
from rillwork.llm.token_files import read_token_files, write_token_files
from rillwork.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from rillwork.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from rillwork.session import create_workspace

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``. Also limits the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    docs_df = repartition_small_input(read_table(spark, folder, "documents"))
    is_held_out = _in_fold(2, of=7)
    model = train_language_model(docs_df.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores_df = score_texts(docs_df, model)
    return scores_df.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of the pattern-matched secrets in each document, plus the spans of all secrets."""

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x.kind.isin(*kinds))

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_findings(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return evaluate_quality(
        repartition_small_input(read_table(spark, folder, "documents"))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces_df = pack_documents(
        repartition_small_input(read_table(spark, folder, "documents")), end_id=0
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        repartition_small_input(read_table(spark, folder, "documents"))
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back, and return a checksum for each document."""
    output_dir = create_workspace(spark)
    write_token_files(read_table(spark, folder, "documents"), output_dir, end_id=2)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, holding out one fifth."""
    labels_df = read_table(spark, folder, "labels").filter(~_in_fold(0, of=5))
    return train_toxicity(read_table(spark, folder, "documents"), labels_df)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out."""
    scores_df = score_toxicity(
        repartition_small_input(read_table(spark, folder, "documents")),
        toxicity_model(spark, folder),
    )
    return scores_df.select(
        "doc_id",
        _in_fold(0, of=5),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's trust and distrust scores."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a digest of those items' ids."""
    marked_df = mark_contamination(
        repartition_small_input(read_table(spark, folder, "documents")),
        read_table(spark, folder, "benchmark"),
    )
    return marked_df.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using a deterministic hash of ``doc_id``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")

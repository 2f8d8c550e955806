"""Text files with one record per line, either ``key|value`` or a bare value."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    instr,
    left,
    lit,
    monotonically_increasing_id,
    split,
    substr,
    when,
)

from rillwork.operators.totals import count_rows, running
from rillwork.sources.files import Folder
from rillwork.sources.keyed_json import decode
from rillwork.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class LineFormat:
    """The format of the text files in a source's ``topic=<name>`` partition directories.

    Attributes:
        numbered: whether each line starts with its ``seq`` and a tab, as in a log dump. Otherwise a topic's
            lines are numbered from 1, ordered by file name and position.
        line_end: the line separator. No other characters are stripped.
    """

    numbered: bool = False
    line_end: str = "\n"

    def read(self, spark: SparkSession, source: str, *topics: str) -> DataFrame:
        """Read the given topics' files as ``seq``, ``topic`` and ``line`` columns."""
        folder = Folder(spark, source)
        if folder.exists() and not folder.glob("topic=*"):
            return spark.createDataFrame([], SCHEMAS["topic_lines"])
        return self.number(
            self._load(spark.read, source).filter(col("topic").isin(*topics))
        )

    def stream(self, spark: SparkSession, source: str) -> DataFrame:
        """Stream the lines of all topics as new files arrive. Pass each micro-batch to :meth:`number`."""
        return self._load(spark.readStream, source)

    def number(
        self, raw_df: DataFrame, last_seq_df: DataFrame | None = None
    ) -> DataFrame:
        """Assign a ``seq`` to each loaded line. ``last_seq_df`` holds the last ``seq`` assigned per ``topic``."""
        if self.numbered:
            parts = split("value", "\t", 2)
            return raw_df.select(
                parts[0].cast("bigint").alias("seq"), "topic", parts[1].alias("line")
            )
        # Each file block is read sequentially by one task, so the generated ID preserves line order within the block.
        indexed_df = raw_df.withColumn("_row", monotonically_increasing_id())
        numbered_df = running(
            indexed_df,
            ["topic"],
            ["_file", "_block", "_row"],
            {"seq": count_rows()},
            start=last_seq_df,
        )
        return numbered_df.select("seq", "topic", col("value").alias("line"))

    def _load(self, reader, source: str) -> DataFrame:
        lines_df = (
            reader.schema("value string, topic string")
            .option("lineSep", self.line_end)
            .text(source)
        )
        if self.numbered:
            return lines_df
        metadata_cols = {
            "_file": col("_metadata.file_name"),
            "_block": col("_metadata.file_block_start"),
        }
        return lines_df.withColumns(metadata_cols)


def split_keys(
    lines_df: DataFrame, is_keyed: Column, separator: str = "|"
) -> DataFrame:
    """Add ``record_key`` and ``payload`` by splitting lines at the first separator where ``is_keyed`` is true.

    Both are null for a keyed line without a separator. For an unkeyed line, the entire line is the payload.
    """
    line = col("line")
    separator_pos = instr(line, separator)
    return lines_df.withColumns(
        {
            "record_key": when(
                is_keyed & (separator_pos > 0), left(line, separator_pos - 1)
            ),
            "payload": when(~is_keyed, line).when(
                separator_pos > 0, substr(line, separator_pos + len(separator))
            ),
        }
    )


def decode_keyed_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse ``key|JSON`` lines, adding ``record_key``, the decoded ``value`` and an ``outcome``.

    The outcome is ``no_key`` if the separator or the key is missing, ``empty`` if nothing follows the
    separator, and otherwise ``ok`` or ``corrupt``.
    """
    outcome = (
        when(coalesce("record_key", lit("")) == "", "no_key")
        .when(col("payload") == "", "empty")
        .otherwise(col("outcome"))
    )
    return decode(split_keys(lines_df, lit(True)), schema).withColumn(
        "outcome", outcome
    )

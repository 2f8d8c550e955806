"""Store a tokenized corpus with token ids bit-packed to the minimum width for the vocabulary.

A corpus is a folder of shards plus a Parquet ``manifest`` that lists them in document order. Each shard is an array
file (:mod:`rillwork.llm.array_files`) containing:

``shape``
    The bits per token, the tokens per block, and the number of leading documents with a null ``doc_id``.
``doc_ids``, ``doc_bounds``
    The document ids in ascending order, and the offset of each document's first token, followed by the token count.
``blocks``, ``block_offsets``, ``block_checksums``
    The packed token ids, the byte offset of each block, and each block's CRC-32.

A data loader needs only :class:`TokenShard`, which memory-maps a shard and unpacks just the requested tokens.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillwork.llm import bits, ragged
from rillwork.llm.array_files import map_arrays, write_arrays
from rillwork.llm.ordering import get_shuffle_partitions, with_offsets
from rillwork.llm.texts import split_batches, to_valid_utf8
from rillwork.llm.tokens import get_encoder, broadcast_tokenizer
from rillwork.session import materialized
from rillwork.sources.files import Folder

IDS_PER_BLOCK = 1 << 13

_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 25,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the token ids to ``folder``, sorted by integer ``doc_id``.

    Returns the manifest: ``file``, ``first_doc_id``, ``last_doc_id``, ``n_docs``, ``n_tokens`` and ``start``, the
    shard's global token offset. A null or empty text is encoded as just ``end_id``. Null document ids sort first, and
    ties are broken by text. A shard is closed once it reaches ``shard_tokens`` tokens, and never splits a document.
    The manifest is written last and excludes files from failed tasks. Raises ``FileExistsError`` if it already exists.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.exists("manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    uri = output_dir.uri
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShardWriter]:
        encoder = get_encoder(tokenizer_broadcast)
        writer = None
        for batch in split_batches(batches):
            writer = writer or _ShardWriter(
                bits.min_bit_width(max(encoder.n_ids, end_id + 1))
            )
            writer.add(batch["doc_id"], *encoder.encode(batch["text"], end_id))
            if writer.n_tokens >= shard_tokens:
                yield writer
                writer = None
        if writer:
            yield writer

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, writer in enumerate(build_shards(batches)):
            entry = writer.write(uri, f"tokens-{partition_id:06}-{shard_index:04}")
            yield pa.record_batch(
                {"task": [partition_id], "number": [shard_index]} | entry
            )

    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    entry_schema = (
        "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
    )
    with materialized(
        sorted_texts.mapInArrow(write_shards, f"task long, number long, {entry_schema}")
    ) as shards:
        manifest = with_offsets(
            shards, ["task", "number"], "n_tokens"
        ).withColumnRenamed("offset", "start")
        manifest.drop("task", "number").write.parquet(f"{uri}/manifest")
    return spark.read.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    uri = Folder(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = TokenShard(f"{uri}/{entry['file']}")
            for _, doc_indices in ragged.groups(
                shard.doc_bounds[:-1] // _IDS_PER_BATCH
            ):
                bounds = shard.doc_bounds[doc_indices[0] : doc_indices[-1] + 2]
                ids = shard.read(bounds[0], bounds[-1])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            shard.doc_ids[doc_indices],
                            mask=doc_indices < shard.n_null_ids,
                        ),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": ragged.to_binary(ids, bounds - bounds[0]).cast(
                            pa.binary()
                        ),
                    }
                )

    shards = spark.read.parquet(f"{uri}/manifest").select("file", "start")
    repartitioned = shards.repartitionByRange(get_shuffle_partitions(spark), "start")
    return repartitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for the token ids in one shard. Offsets are relative to the start of the shard."""

    def __init__(self, uri: str):
        self._uri, arrays = uri, map_arrays(uri)
        self.width, self._block_ids, self.n_null_ids = arrays["shape"].tolist()
        self.doc_ids = arrays["doc_ids"]
        self.doc_bounds = arrays["doc_bounds"]
        self._blocks = arrays["blocks"]
        self._offsets = arrays["block_offsets"]
        self._checksums = arrays["block_checksums"]

    def __len__(self) -> int:
        return int(self.doc_bounds[-1])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the required blocks and verifying their checksums."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"{self._uri} has {len(self)} ids, and none from {start} to {end}"
            )
        ids = np.empty(end - start, "<u4")
        for block in range(start // self._block_ids, -(-end // self._block_ids)):
            block_start = block * self._block_ids
            byte_offset = self._offsets[block]
            if (
                zlib.crc32(self._blocks[byte_offset : self._offsets[block + 1]])
                != self._checksums[block]
            ):
                raise ValueError(f"block {block} of {self._uri} is damaged")
            lower = max(start, block_start)
            upper = min(end, block_start + self._block_ids)
            positions = np.arange(lower - block_start, upper - block_start)
            ids[lower - start : upper - start] = bits.take(
                self._blocks[byte_offset:], self.width, positions
            )
        return ids

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        index = self.n_null_ids + np.searchsorted(
            self.doc_ids[self.n_null_ids :], doc_id
        )
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.read(*self.doc_bounds[index : index + 2])


class _ShardWriter:
    """Bit-packs full blocks as token ids are added, so that a shard is buffered only in packed form."""

    def __init__(self, bit_width: int):
        self.n_tokens, self._width = 0, bit_width
        self._doc_ids = []
        self._lengths = []
        self._packed = []
        self._rest = np.zeros(0, "<u4")

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        # Copy the document ids so that the buffer they share with the batch's texts can be freed.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(bounds))
        self.n_tokens += len(ids)
        ids = np.append(self._rest, ids)
        full_blocks, self._rest = np.split(ids, [len(ids) - len(ids) % IDS_PER_BLOCK])
        self._packed.append(bits.pack(full_blocks, self._width)[: -len(bits.PADDING)])

    def write(self, folder: str, stem: str) -> dict:
        """Write the shard and return its manifest entry as a dict of columns."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        blocks = np.concatenate([*self._packed, bits.pack(self._rest, self._width)])
        size_bytes = len(blocks) - len(bits.PADDING)
        offsets = np.append(
            np.arange(0, size_bytes, IDS_PER_BLOCK * self._width // 8), size_bytes
        )
        arrays = {
            "shape": np.array([self._width, IDS_PER_BLOCK, doc_ids.null_count]),
            "doc_ids": doc_ids.fill_null(0).to_numpy(),
            "doc_bounds": ragged.lengths_to_bounds(np.concatenate(self._lengths)),
            "block_offsets": offsets,
            "block_checksums": np.array(
                [zlib.crc32(blocks[a:b]) for a, b in zip(offsets, offsets[1:])], "<u4"
            ),
            "blocks": blocks,
        }
        filename, _ = write_arrays(folder, stem, arrays)
        doc_id_range = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        return (
            {"file": [filename]}
            | doc_id_range
            | {"n_docs": [len(doc_ids)], "n_tokens": [self.n_tokens]}
        )

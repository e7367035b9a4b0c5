"""Write a corpus as seekable shards of token ids, and read back all or a subset of its documents.

    <folder>/shards/part-00000-0000.zst     consecutive documents; see ``shard_format``
    <folder>/manifest                       Parquet, one row per shard; written last

Tasks write shards directly through Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure). A shard is
renamed to its final path only once complete. Task retries are idempotent: they write the same bytes to the same path.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from earlybell.concurrency import task_count
from earlybell.llm.batches import SLICE_BYTES, to_binary_array, lengths_to_offsets
from earlybell.llm.shard_format import ShardReader, ShardWriter
from earlybell.llm.shipping import ship_library
from earlybell.llm.tokens import Vocabulary, select_id_and_text, sort_by_id
from earlybell.llm.word_cache import ID_TYPE
from earlybell.operators.ordering import exclusive_running_sum
from earlybell.storage.files import exists, full_uri
from earlybell.storage.workspace import materialize

SHARD_BYTES = 256 << 20

# Also cap the documents per shard, to bound the seek table that the writer and reader hold in memory.
SHARD_DOCUMENTS = 250_000

_SHARD_COLUMNS = "place long, name string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
_SHARD_SCHEMA = pa.schema(
    (name, pa.string() if dtype == "string" else pa.int64())
    for name, dtype in map(str.split, _SHARD_COLUMNS.split(","))
)


def write_token_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write each document's token ids to a new ``folder``, sorted by ``doc_id``, and return the manifest.

    Null or empty text is encoded as just the end id, and long text is stored as one large frame. Null ids sort
    first, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns are ignored
    regardless of their names. Empty input produces an empty manifest and no shards.
    """
    spark = documents.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    shards_uri = full_uri(spark, f"{folder}/shards")
    id_bytes = 2 if vocabulary.largest_id() < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, shards_dir), partition_id = (
            FileSystem.from_uri(shards_uri),
            TaskContext.get().partitionId(),
        )
        encoded = vocabulary.encode_batches(batches)
        records = chain.from_iterable(
            zip(doc_ids.to_pylist(), ids.to_pylist()) for doc_ids, ids in encoded
        )
        for shard_index, first_record in enumerate(records):
            name = f"part-{partition_id:05d}-{shard_index:04d}.zst"
            temp_path = f"{shards_dir}/.{uuid4().hex}.unfinished"
            fs.create_dir(shards_dir)
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=SLICE_BYTES
            ) as stream:
                writer = ShardWriter(stream, id_bytes)
                for doc_id, ids in chain([first_record], records):
                    writer.add(doc_id, np.frombuffer(ids, ID_TYPE))
                    if (
                        writer.n_bytes >= shard_bytes
                        or len(writer.doc_ids) >= SHARD_DOCUMENTS
                    ):
                        break
                writer.finish()
            fs.move(temp_path, f"{shards_dir}/{name}")
            written_ids = writer.doc_ids
            row = (
                partition_id << 32 | shard_index,
                name,
                written_ids[0],
                written_ids[-1],
                len(written_ids),
                writer.n_tokens,
            )
            yield pa.record_batch([[value] for value in row], _SHARD_SCHEMA)

    ship_library(spark)
    shards_df = materialize(
        sort_by_id(select_id_and_text(documents)).mapInArrow(
            write_partition, _SHARD_COLUMNS
        )
    )
    manifest_df = shards_df.withColumn(
        "first_token", exclusive_running_sum("n_tokens", [], "place")
    ).drop("place")
    manifest_df.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (the token offset within the corpus) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``doc_ids`` is given, shards are pruned by id range
    and only the requested documents' frames are read. A corrupt shard raises ``CorruptShardError``.
    """
    shards_uri = full_uri(spark, f"{folder}/shards")
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def may_contain_requested_ids(shard: dict) -> bool:
        first_id = shard["first_doc_id"]
        last_id = shard["last_doc_id"]
        start_index = (
            0 if first_id is None else np.searchsorted(requested_ids, first_id)
        )
        return last_id is not None and start_index < np.searchsorted(
            requested_ids, last_id, "right"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shards_dir = FileSystem.from_uri(shards_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or may_contain_requested_ids(shard):
                with fs.open_input_file(f"{shards_dir}/{shard['name']}") as stream:
                    yield from _read_shard_documents(
                        ShardReader(stream), shard["first_token"], requested_ids
                    )

    ship_library(spark)
    manifest_df = spark.read.parquet(f"{folder}/manifest").repartition(
        task_count(spark)
    )
    return manifest_df.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def _read_shard_documents(
    reader: ShardReader, first_token: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    indices = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        indices = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(requested_ids)))
    lengths = np.diff(reader.token_offsets)
    batch_ids = (
        lengths_to_offsets(lengths[indices])[:-1] * ID_TYPE.itemsize // SLICE_BYTES
    )
    for batch_id in np.unique(batch_ids):
        batch = indices[batch_ids == batch_id]
        ids = to_binary_array(
            np.concatenate(list(map(reader.ids, batch)), dtype=ID_TYPE),
            lengths_to_offsets(lengths[batch]),
        )
        starts = first_token + reader.token_offsets[batch]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(batch),
                "start": starts,
                "ids": ids.cast(pa.binary()),
            }
        )

"""Store a tokenized corpus as flat binary files that a training job can memory-map.

Documents are range-partitioned into shards by ``doc_id``. Each shard consists of three headerless, little-endian files:

- ``<name>.tokens``: the concatenated token IDs of its documents, as unsigned integers of ``id_bytes`` bytes.
- ``<name>.offsets``: the start offset of each document plus the final end offset, as unsigned 64-bit integers.
- ``<name>.docs``: the doc_ids as signed 64-bit integers. Documents with a null doc_id sort last and have no entry here.

The ``manifest`` Parquet table has one row per shard. Its ``token_base`` and ``doc_base`` columns are prefix sums over
the preceding shards, so tasks run independently and nothing is tokenized twice.

Each task attempt writes to unique file names. Only successful attempts are recorded in the manifest, which is written
last. Executor loss can therefore leave orphan files behind, but cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesounder.llm.corpus import select_texts
from lakesounder.llm.kernels import arrays
from lakesounder.llm.tasks import Batches, BatchResults, map_batches
from lakesounder.llm.tokenizer import ID_TYPE, DocumentTokenizer
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.ordering import with_totals_by_step
from lakesounder.scaling.skew import get_shuffle_partitions
from lakesounder.sources.storage import StoragePath

MANIFEST = "manifest"

_SHARDS_SCHEMA = (
    "shard bigint, name string, id_bytes int, n_docs bigint, n_tokens bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKEN_BATCH_SIZE = 2**21


def write_token_files(
    docs: DataFrame, tokenizer: DocumentTokenizer, path: str, shards: int | None = None
) -> None:
    """Tokenize every row and write the token IDs to at most ``shards`` shards, in ascending doc_id order.

    Null or empty text produces only the end-of-document token. Rows with the same doc_id are adjacent, ordered by text
    hash. Empty input produces an empty manifest. Raises FileExistsError if ``path`` already contains a corpus.
    """
    spark = docs.sparkSession
    target = StoragePath(spark, path)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{path} already holds token files")
    sort_cols = F.col("doc_id").asc_nulls_last(), F.col("text_hash")
    sorted_df = (
        select_texts(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(shards or get_shuffle_partitions(spark), *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    with Workspace(spark) as workspace:
        shards_df = workspace.stage(
            map_batches(
                sorted_df,
                _write_shard,
                _SHARDS_SCHEMA,
                tokenizer=tokenizer,
                uri=target.qualified(),
            )
        )
        cumulative_df = with_totals_by_step(
            shards_df,
            ["id_bytes"],
            "shard",
            {"token_base": "n_tokens", "doc_base": "n_docs"},
        )
        cumulative_df.withColumns(
            {
                "token_base": F.col("token_base") - F.col("n_tokens"),
                "doc_base": F.col("doc_base") - F.col("n_docs"),
            }
        ).write.parquet((target / MANIFEST).uri)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one (doc_id, start, n_tokens, ids) row per document. ``start`` is the global token offset."""
    source = StoragePath(spark, path)
    manifest_df = spark.read.parquet((source / MANIFEST).uri)
    repartitioned_df = manifest_df.repartitionById(
        get_shuffle_partitions(spark), F.col("shard").cast("int")
    )
    return map_batches(
        repartitioned_df, _read_shards, _DOCUMENTS_SCHEMA, uri=source.qualified()
    )


class TokenShard:
    """Reader for a single shard, usable without Spark. ``shard[i]`` returns the token IDs of the i-th document.

    Files on a mounted file system are memory-mapped for zero-copy reads. On an object store, each access fetches
    only the requested byte range.
    """

    def __init__(self, uri: str, name: str, id_bytes: int) -> None:
        filesystem, path = _resolve_filesystem(uri)
        self._type = np.dtype(f"<u{id_bytes}")
        self._tokens = filesystem.open_input_file(f"{path}/{name}.tokens")
        self.offsets = np.frombuffer(
            filesystem.open_input_file(f"{path}/{name}.offsets").read_buffer(), "<i8"
        )
        self.doc_ids = np.frombuffer(
            filesystem.open_input_file(f"{path}/{name}.docs").read_buffer(), "<i8"
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        doc_index = range(len(self))[index]
        return self.tokens(self.offsets[doc_index], self.offsets[doc_index + 1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in the range [start, end) of the shard, ignoring document boundaries."""
        self._tokens.seek(start * self._type.itemsize)
        return np.frombuffer(
            self._tokens.read_buffer((end - start) * self._type.itemsize), self._type
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, path = uri.partition("://")
    if scheme == "file" or not separator:
        return fs.LocalFileSystem(use_mmap=True), path or uri.removeprefix("file:")
    return fs.FileSystem.from_uri(f"s3://{path}" if scheme in ("s3a", "s3n") else uri)


def _write_shard(
    batches: Batches, tokenizer: DocumentTokenizer, uri: str
) -> BatchResults:
    text_batches = arrays.split_text_batches(batches)
    if (first_batch := next(text_batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    id_type = tokenizer.narrowest_type()
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{extension}")
            )
            for extension in ("tokens", "offsets", "docs")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], text_batches):
            token_ids, offsets = tokenizer.encode(batch["text"])
            token_file.write(token_ids.astype(id_type))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
    yield {
        "shard": [shard_id],
        "name": [name],
        "id_bytes": [id_type.itemsize],
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
    }


def _read_shards(batches: Batches, uri: str) -> BatchResults:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(uri, entry["name"], entry["id_bytes"])
        if (len(shard), shard.offsets[-1]) != (entry["n_docs"], entry["n_tokens"]):
            raise ValueError(
                f"Shard {entry['name']} in {uri} does not match the manifest"
            )
        for start, end in arrays.split_by_weight(
            np.diff(shard.offsets), _TOKEN_BATCH_SIZE
        ):
            offsets = shard.offsets[start : end + 1]
            doc_ids = pa.array(shard.doc_ids[start:end])
            token_ids = shard.tokens(offsets[0], offsets[-1]).astype(ID_TYPE)
            if len(token_ids) != offsets[-1] - offsets[0]:
                raise ValueError(f"Shard {entry['name']} in {uri} is cut short")
            yield {
                "doc_id": pa.concat_arrays(
                    [doc_ids, pa.nulls(end - start - len(doc_ids), pa.int64())]
                ),
                "start": entry["token_base"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(token_ids, offsets - offsets[0]),
            }

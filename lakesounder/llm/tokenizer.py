"""Document tokenizer for use on Spark executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lakesounder.llm.kernels.tokenizing import Encoder
from lakesounder.llm.worker import get_or_create_for_stage
from lakesounder.sources.storage import StoragePath

# Token ID columns are always stored as binary, packed with this dtype.
ID_TYPE = np.dtype("<u4")


class DocumentTokenizer:
    """Tokenizer defined by a ``tokenizers`` file and an end-of-document token ID.

    The file is read once and broadcast, so executors do not need access to it. Paths without a scheme are read locally.
    """

    def __init__(self, spark: SparkSession, file: str, end_id: int) -> None:
        if "://" in str(file):
            definition = StoragePath(spark, file).read_text()
        else:
            with open(file, encoding="utf-8") as local_file:
                definition = local_file.read()
        self._definition = spark.sparkContext.broadcast(definition)
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-null texts and return the concatenated token IDs and per-text offsets."""
        return self._encoder().encode(texts, self.end_id)

    def narrowest_type(self) -> np.dtype:
        """Return the smallest little-endian dtype (uint16 or uint32) that can represent every token ID."""
        max_token_id = max(self._encoder().vocabulary_size - 1, self.end_id)
        return np.dtype("<u2") if max_token_id < 2**16 else ID_TYPE

    def _encoder(self) -> Encoder:
        """Return the encoder, created once per worker and stage so that tasks share its word cache."""
        definition = self._definition.value
        return get_or_create_for_stage(definition, lambda: Encoder(definition))

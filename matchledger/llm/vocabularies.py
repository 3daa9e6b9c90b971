"""Broadcast a tokenizer's vocabulary so that executors don't need a local copy of the file."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from matchledger.llm.corpus import broadcast_kernel
from matchledger.llm.kernels.bpe import Vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 * 2**20


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a `tokenizers` vocabulary, by default the byte-level one in $TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary")
    return broadcast_kernel(spark, Vocabulary(file.read_text(encoding="utf-8")))

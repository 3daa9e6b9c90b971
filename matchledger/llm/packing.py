"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hashed into groups of a few thousand, and each group is packed independently. This is
nearly as dense as packing globally, takes one balanced shuffle and mixes the sources.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.llm.corpus import select_id_and_text, map_texts
from matchledger.llm.kernels.first_fit import ID_BYTES, cut_documents, place_pieces
from matchledger.llm.vocabularies import broadcast_vocabulary

SEQUENCE_TOKENS = 1024
_GROUPS_PER_TASK = 16
_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PACKED_CHUNKS_SCHEMA = f"{_CHUNKS_SCHEMA}, group long, bin long, offset long"


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    documents_per_group: int = 4096,
    seed: int = 0,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenize each row's text, append `eos_id`, and assign each chunk a position in a sequence.

    Only documents longer than `capacity` tokens are split, into full chunks and a remainder.
    Columns: `doc_id`; `start`, the chunk's token offset in the document; `length`; `doc_tokens`;
    `sequence_id`; `offset` in that sequence, contiguous from 0; and `ids`, as little-endian
    unsigned 32-bit integers. `vocabulary_path` points to a `tokenizers` file.

    A null or empty text yields only `eos_id`. Every row is packed, including duplicates and rows
    with a null id. Chunks of equal length are packed in pseudorandom order; the result depends only
    on the rows and `seed`.
    """
    n_groups = max(-(-docs.count() // documents_per_group), 1)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_groups, 16 * n_cores), n_groups // _GROUPS_PER_TASK)
    shared_vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    split_into_chunks = partial(cut_documents, shared_vocabulary, capacity, eos_id)
    chunks = map_texts(select_id_and_text(docs), split_into_chunks, _CHUNKS_SCHEMA)
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "doc_tokens"), F.lit(n_groups))
    tiebreaker = F.xxhash64(F.lit(seed), "doc_id", "start", "ids")
    packed = (
        chunks.withColumn("group", group)
        .repartitionById(n_tasks, F.col("group").cast("int"))
        .sortWithinPartitions("group", F.desc("length"), tiebreaker)
        .mapInArrow(partial(place_pieces, capacity), _PACKED_CHUNKS_SCHEMA)
    )
    sequence_id = (F.col("bin") * n_groups + F.col("group")).alias("sequence_id")
    return packed.select(
        "doc_id", "start", "length", "doc_tokens", sequence_id, "offset", "ids"
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Assemble the chunks from `pack_documents` into one row per training sequence.

    Columns: `sequence_id`; `n_tokens` before padding; the `doc_ids` and `lengths` of its chunks,
    for attention masks; and `ids`, padded to `capacity` unless `n_tokens` is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        *named_columns(
            n_tokens="sum(length)",
            parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))",
        )
    )
    ids = F.expr("aggregate(parts.ids, X'', (joined, part) -> concat(joined, part))")
    padded = F.rpad(
        ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *named_columns(doc_ids="parts.doc_id", lengths="parts.length"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )

"""Cluster near-duplicate documents using banded min-max hashing (LSH) and exact verification.

Identical shingle sets are deduplicated first, and the rest are bucketed by signature band. The
result matches an all-pairs comparison within each bucket, without materializing the pairs:

1. Each document is compared with the first document in each of its buckets. This takes linear work
   and connects most members of a cluster of any size.
2. A bucket that still spans several components is assigned to the largest, its `host`. Documents
   outside the host component are compared with all documents in the host's buckets.

Comparisons run in tiles of bounded size, so buckets can be arbitrarily large and are never capped.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.llm.corpus import select_id_and_text, text_udf
from matchledger.llm.kernels.min_max_hash import SimilarityConfig
from matchledger.llm.side_tables import join_side_table
from matchledger.operators.frames import union_all
from matchledger.operators.graphs import connected_components
from matchledger.operators.hot_keys import join_summary
from matchledger.sources.scratch import scratch_table

# A tile holds two blocks of texts. A block has at most about 512 texts, however short they are.
BLOCK_BYTES = 2**20
_MIN_TEXT_BYTES = 2048
# Hosts with more blocks than this are treated as skewed and pruned before comparison.
_SKEW_THRESHOLD_BLOCKS = 8
_MAX_TASK_EDGES = 16_000
_SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest id in the connected component, and only that document is kept.
    Texts that are null or have no words match nothing. Rows with a null id also match nothing and
    get a null component. Rows that share an id form one document with the edges of all their texts.
    """
    texts = select_id_and_text(docs)
    sketch = text_udf(similarity.sketches, _SKETCH_SCHEMA)("text")
    sketches = scratch_table(
        texts.withColumn("sketch", sketch).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    shingle_sets = scratch_table(
        valid_sketches.groupBy("digest").agg(
            *named_columns(
                doc_id="min(doc_id)", last_id="max(doc_id)", buckets="first(buckets)"
            )
        )
    )
    canonical_ids = shingle_sets.where("doc_id < last_id").selectExpr(
        "digest", "doc_id AS b"
    )
    exact_edges = valid_sketches.join(canonical_ids, "digest").selectExpr(
        "doc_id AS a", "b"
    )
    edges = union_all(
        [
            exact_edges,
            *_find_edges_in_buckets(shingle_sets, texts, similarity, block_bytes),
        ]
    )

    labels = connected_components(edges, _MAX_TASK_EDGES).withColumnRenamed(
        "node", "doc_id"
    )
    min_ids = labels.groupBy("component").agg(*named_columns(smallest_id="min(doc_id)"))
    clustered = sketches.join(
        join_summary(labels, min_ids, ["component"]), "doc_id", "left"
    )
    component_id = "coalesce(smallest_id, doc_id)"
    return clustered.select(
        "doc_id",
        "n_shingles",
        *named_columns(component_id=component_id, kept=f"doc_id <=> {component_id}"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, deduplicated by non-null id and text."""
    results = find_near_duplicates(docs, similarity).where("doc_id IS NOT NULL")
    dropped_or_repeated = scratch_table(
        results.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    unique_docs = join_side_table(
        docs, dropped_or_repeated.select("doc_id"), ["doc_id"], "anti"
    )
    repeated_ids = dropped_or_repeated.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = join_side_table(docs, repeated_ids, ["doc_id"], "semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _find_edges_in_buckets(
    shingle_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> list[DataFrame]:
    """Return edges (`a`, `b`) that transitively connect all near-duplicates sharing a bucket."""
    entries = shingle_sets.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        *named_columns(first_id="min(doc_id)", size="count(*)")
    )
    members = scratch_table(
        entries.join(scratch_table(buckets.where("size > 1")), "bucket")
    )
    member_texts = join_side_table(
        texts, members.select("doc_id").distinct(), ["doc_id"]
    )
    tiling_columns = named_columns(
        lot="xxhash64(text)", weight=f"greatest(octet_length(text), {_MIN_TEXT_BYTES})"
    )
    candidates = scratch_table(member_texts.select("*", *tiling_columns))

    star_pairs = members.select(
        "doc_id",
        *named_columns(
            host="first_id", component="doc_id", is_probe="doc_id = first_id"
        ),
    )
    initial_edges = _compare_candidates(
        _assign_to_hosts(star_pairs, candidates), candidates, similarity, block_bytes
    )
    labels = connected_components(initial_edges, _MAX_TASK_EDGES).withColumnRenamed(
        "node", "doc_id"
    )

    # Skip buckets of size two: their only pair was compared in the first pass.
    unresolved = _assign_to_hosts(
        _get_unresolved_members(members.where("size > 2"), labels), candidates
    )
    matchable = _prune_unmatchable(
        unresolved, candidates, similarity, _SKEW_THRESHOLD_BLOCKS * block_bytes
    )
    return [
        labels.selectExpr("doc_id AS a", "component AS b"),
        _compare_candidates(matchable, candidates, similarity, block_bytes),
    ]


def _get_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, each with its bucket's host."""
    labelled = members.join(labels, "doc_id", "left").selectExpr(
        "bucket", "doc_id", "coalesce(component, doc_id) AS component"
    )
    hosts = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            *named_columns(
                host="min_by(component, struct(-count, component))",
                n_components="count(*)",
            )
        )
        .where("n_components > 1")
    )
    return join_summary(labelled, hosts, ["bucket"]).selectExpr(
        "doc_id", "host", "component", "component != host AS is_probe"
    )


def _assign_to_hosts(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one narrow row per text and `host`, deduplicated across buckets."""
    weights = candidates.select("doc_id", "lot", "weight")
    return scratch_table(members.distinct().join(weights, "doc_id").distinct())


def _prune_unmatchable(
    assignments: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    skew_threshold_bytes: int,
) -> DataFrame:
    """Drop texts at skewed hosts that have too many unique shingles to match any other text.

    Texts that merely share a long passage fill large buckets, and comparing them all would take
    quadratic time. This filter never drops a match and costs two aggregations.
    """
    host_sizes = assignments.groupBy("host").agg(*named_columns(load="sum(weight)"))
    skewed_hosts = scratch_table(host_sizes.where(F.col("load") > skew_threshold_bytes))
    if skewed_hosts.isEmpty():
        return assignments
    join_keys = ["doc_id", "lot"]
    skewed_rows = assignments.join(skewed_hosts, "host", "semi")
    shingle_udf = text_udf(similarity.listed_sets, "array<long>")
    shingles = (
        candidates.join(skewed_rows, join_keys, "semi")
        .select(*join_keys, shingle_udf("text").alias("shingles"))
        .select(
            *join_keys,
            *named_columns(n_shingles="size(shingles)", shingle="explode(shingles)"),
        )
    )
    doc_aggs = [F.min(column).alias(column) for column in (*join_keys, "n_shingles")]
    unique_shingles = (
        shingles.groupBy("shingle")
        .agg(*doc_aggs, *named_columns(n="count(*)"))
        .where("n = 1")
    )
    unmatchable = (
        unique_shingles.groupBy(*join_keys, "n_shingles")
        .count()
        .where(
            f"100 * (n_shingles - count) < {similarity.percent} * bigint(n_shingles)"
        )
    )
    unskewed_rows = assignments.join(skewed_hosts, "host", "anti")
    return scratch_table(
        unskewed_rows.unionByName(skewed_rows.join(unmatchable, join_keys, "anti"))
    )


def _compare_candidates(
    assignments: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Compare each probe text with all texts assigned to the same host.

    Each host has a grid of tiles. Probes are hash-partitioned across its rows, and all texts across
    its columns.
    """
    grids = assignments.groupBy("host").agg(
        *named_columns(
            n_rows=f"ceil(sum(if(is_probe, weight, 0)) / {block_bytes})",
            n_columns=f"ceil(sum(weight) / {block_bytes})",
        )
    )
    row = "pmod(lot, n_rows)"
    column = "pmod(lot, n_columns)"
    column_tiles = f"sequence({column}, n_rows * n_columns - 1, n_columns)"
    row_tiles = f"sequence({row} * n_columns, ({row} + 1) * n_columns - 1)"
    tile_ids = f"array_union({column_tiles}, if(is_probe, {row_tiles}, array()))"
    tiles = (
        join_summary(assignments, grids.where("n_rows > 0"), ["host"])
        .join(
            candidates.drop("weight").dropDuplicates(["doc_id", "lot"]),
            ["doc_id", "lot"],
        )
        .withColumn("tile", F.explode(F.expr(tile_ids)))
        .withColumn("is_probe", F.expr(f"is_probe AND tile DIV n_columns = {row}"))
        .select("host", "tile", "component", "is_probe", "text")
    )

    def confirm_matches(tile: pa.Table) -> pa.Table:
        return similarity.confirm(tile)

    return tiles.groupBy("host", "tile").applyInArrow(confirm_matches, "a long, b long")

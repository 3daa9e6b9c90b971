"""Detect exact and near-duplicate passages across documents with collinear seed chaining.

Word comparison ignores case and punctuation. Most seed matches in a large corpus are coincidental,
but every passage has some whose following words also match within two edits. Such seeds form a
class, and each is joined to the first occurrence of its class, in the document with the smallest
id. This resolves most copies with one match per seed, however many copies exist. A document's
matches are chained per source, and only the words along the chains are shuffled for alignment.

A class's first occurrence may contain only a fragment of a passage that later documents share in
full. Seeds outside all passages, or at their edges, are therefore aligned against the other
documents that contain them, in tiles of bounded size. Finally, spans that could still be exact
duplicates are compared in full. As a result, no repeated passage is left intact, and every word of
an exact repeat is removed.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns, over, total
from matchledger.llm.corpus import select_id_and_text, map_texts, text_udf
from matchledger.llm.kernels.chaining import PassageRules
from matchledger.llm.kernels.passage_batches import (
    WORD_BYTES,
    align_chains,
    chain_matches,
    cut_words,
    list_asking_seeds,
    list_stretches,
    pack_words,
    request_stretches,
    search_tiles,
)
from matchledger.llm.kernels.seed_classes import (
    BLOCK_WORDS,
    deal_seeds,
    list_runs,
    match_seeds,
)
from matchledger.llm.side_tables import join_side_table
from matchledger.operators.frames import union_all
from matchledger.sources.scratch import scratch_table

_SEEDS_SCHEMA = "doc_id long, text_hash long, seed long, x int, is_first boolean"
_PACKED_SCHEMA = "bucket long, is_spare boolean, records binary"
_RUNS_SCHEMA = "doc_id long, x int, source_id long, y int, commonness byte, size int"
_CHAINS_TYPE = "array<struct<source_id: long, anchors: array<struct<x: int, y: int>>>>"
_PASSAGES_TYPE = (
    "array<struct<x: long, x_end: long, y: long, y_end: long, edits: long>>"
)
_REQUESTS_TYPE = "array<struct<source_id: long, y: int, leads: long>>"
_POSITIONS_TYPE = "array<struct<x: int, source_id: long, y: int>>"
_SEED_HITS_SCHEMA = (
    "doc_id long, text_hash long, place long, source_id long,"
    " x long, x_end long, y long, y_end long, edits long"
)
_CUT_RESULT_SCHEMA = (
    "text string, spans array<struct<start: long, end: long>>, n_cut_words long"
)
_EARLIER_MATCHES_SQL = "filter(shared, run -> run.source_id < doc_id)"
# Classes with nearby first occurrences, such as those of one line, are searched together.
_BLOCK_KEYS = ["source_id", "block"]
_TEXT_BYTES_PER_BUCKET = 2 * 2**20
_BUCKETS_PER_TASK = 4
_ALIGNMENTS_PER_TASK = 8192
_ALIGNMENT_BYTES_PER_TASK = 4 * 2**20
# Match the buckets in several passes so that only a fraction of the seeds is on disk at once.
_NUM_PASSES = 3
# Approximate limit on query regions per tile, and on candidate regions. Each is about 1 KB.
_TILE_SIDE = 8192


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage that a document repeats from a document with a smaller id.

    Columns: `doc_id` with `start_word` and `end_word`; `source_id` with `source_start_word` and
    `source_end_word`; the `edits` in their alignment; and the document's `text_hash`, which
    distinguishes rows that share an id. Ends are exclusive, and a document's passages may overlap.

    Repeats within one document and duplicate rows are ignored. Rows with a null text or id have no
    passages and are never used as a source.
    """
    texts = _hash_texts(docs).where("doc_id IS NOT NULL")
    # A text has at most one seed per word, which bounds the size of the collected lists.
    seeds = scratch_table(
        _find_shared_seed_runs(texts, rules)
        .groupBy("doc_id")
        .agg(
            *named_columns(
                shared="sort_array(collect_list(struct(x, source_id, y, size, commonness)))"
            )
        )
    )
    conflicting_ids = scratch_table(
        texts.groupBy("doc_id")
        .agg(*named_columns(n="count(DISTINCT text_hash)"))
        .where("n > 1")
    )

    def join_seeds_with(passages: DataFrame, **extra_aggs: str) -> DataFrame:
        # Seeds are keyed by id, and one text's passages don't cover another text with the same id.
        coverage = passages.groupBy("doc_id").agg(
            *named_columns(passages="collect_set(struct(x, x_end))", **extra_aggs)
        )
        return seeds.join(
            coverage.join(conflicting_ids, "doc_id", "anti"), "doc_id", "left"
        )

    first_pass = scratch_table(_align(_chain_seeds(seeds, rules), texts, rules))
    regions = _find_unresolved_regions(
        seeds, join_seeds_with(first_pass, n_words="max(n_words)"), rules
    )
    second_pass = _search_candidate_sources(regions, texts, rules)
    aligned = scratch_table(
        first_pass.drop("n_words").unionByName(second_pass).distinct()
    )
    exact = _merge_exact_matches(
        _find_candidate_spans(seeds, join_seeds_with(aligned), texts, rules), rules
    )
    covered = aligned.selectExpr(
        "doc_id AS id", "text_hash AS hash", "x AS low", "x_end AS high"
    )
    is_covered = F.expr(
        "doc_id = id AND text_hash = hash AND low <= x AND x_end <= high"
    )
    return aligned.unionByName(exact.join(covered, is_covered, "anti")).select(
        "doc_id",
        *named_columns(start_word="x", end_word="x_end"),
        "source_id",
        *named_columns(source_start_word="y", source_end_word="y_end"),
        "edits",
        "text_hash",
    )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages`, keeping each in its source document.

    Returns every row, with `doc_id`, `has_repeats`, `n_cut_words`, the removed `spans` (`start` and
    `end` in code points of the original text) and the remaining `text` (empty if it was null).
    """
    cuts = (
        find_repeated_passages(docs, rules)
        .groupBy("doc_id", "text_hash")
        .agg(*named_columns(cuts="collect_set(struct(start_word, end_word))"))
    )
    joined = join_side_table(
        _hash_texts(docs), cuts, ["doc_id", "text_hash"], "left", "80 + 32 * size(cuts)"
    )
    has_repeats = F.col("cuts").isNotNull()
    result = text_udf(cut_words, _CUT_RESULT_SCHEMA)(
        F.when(has_repeats, F.col("text")).otherwise(""), "cuts"
    )
    return joined.select(
        "doc_id",
        has_repeats.alias("has_repeats"),
        result["n_cut_words"].alias("n_cut_words"),
        result["spans"].alias("spans"),
        F.when(has_repeats, result["text"]).otherwise(F.col("text")).alias("text"),
    )


def _hash_texts(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))


def _find_shared_seed_runs(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Find runs of seeds whose classes occur in several documents, with their first occurrences."""
    n_bytes = texts.selectExpr(total("octet_length(text)")).first()[0]
    n_buckets = n_bytes // _TEXT_BYTES_PER_BUCKET + 1
    parallelism = texts.sparkSession.sparkContext.defaultParallelism

    def partition_by_bucket(df: DataFrame, n_active_buckets: int) -> DataFrame:
        n_partitions = max(
            n_active_buckets // _BUCKETS_PER_TASK, min(n_active_buckets, parallelism)
        )
        return df.repartition(n_partitions, "bucket").sortWithinPartitions(
            "bucket", "is_spare"
        )

    def match_buckets(buckets: range) -> DataFrame:
        bucket_seeds = partial(deal_seeds, rules, n_buckets, buckets)
        bucketed = partition_by_bucket(
            map_texts(texts.drop("text_hash"), bucket_seeds, _PACKED_SCHEMA),
            len(buckets),
        )
        return scratch_table(
            map_texts(bucketed, partial(match_seeds, rules, n_buckets), _PACKED_SCHEMA)
        )

    bounds = sorted({n_buckets * i // _NUM_PASSES for i in range(_NUM_PASSES + 1)})
    matches = union_all(match_buckets(range(*pair)) for pair in pairwise(bounds))
    return map_texts(partition_by_bucket(matches, n_buckets), list_runs, _RUNS_SCHEMA)


def _estimate_num_partitions(alignments: DataFrame) -> int:
    """Size partitions by row count: alignment is CPU-heavy per byte, so AQE would use too few."""
    parallelism = alignments.sparkSession.sparkContext.defaultParallelism
    return max(alignments.count() // _ALIGNMENTS_PER_TASK, parallelism)


def _with_block(positions: DataFrame) -> DataFrame:
    return positions.select("*", *named_columns(block=f"y DIV {BLOCK_WORDS}"))


def _with_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Keep seeds found in several documents and add the first occurrence's `source_id` and `y`."""
    seeds = scratch_table(seeds)
    first_occurrences = (
        seeds.where("is_first")
        .groupBy("seed")
        .agg(
            *named_columns(
                source_id="min(doc_id)", y="min_by(x, doc_id)", n_documents="count(*)"
            )
        )
    )
    return seeds.join(scratch_table(first_occurrences.where("n_documents > 1")), "seed")


def _chain_seeds(seeds: DataFrame, rules: PassageRules) -> DataFrame:
    """Return each chain's `doc_id`, `source_id`, `anchors` and alignment start offsets."""
    chains = text_udf(partial(chain_matches, rules), _CHAINS_TYPE)(
        F.expr(_EARLIER_MATCHES_SQL)
    )
    start_offsets = {
        f"{axis}_from": f"greatest(anchors[0].{axis} - {rules.margin}, 0)"
        for axis in "xy"
    }
    return scratch_table(
        seeds.select("doc_id", F.inline(chains)).select(
            "*", *named_columns(**start_offsets)
        )
    )


def _align(chains: DataFrame, texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Align the chains into passages. Source words are sliced before they are shuffled again."""

    def load_words(id_col: str) -> DataFrame:
        required_ids = chains.select(id_col).distinct()
        return (
            join_side_table(
                texts.withColumnRenamed("doc_id", id_col), required_ids, [id_col]
            )
            .select(
                id_col,
                "text_hash",
                text_udf(pack_words, "binary")("text").alias("words"),
            )
            .dropDuplicates([id_col, "text_hash"])
        )

    def slice_words(axis: str) -> Column:
        start = F.col(f"{axis}_from")
        end = F.element_at("anchors", -1)[axis] + rules.seed_words + rules.margin
        return F.substring("words", start * WORD_BYTES + 1, (end - start) * WORD_BYTES)

    anchors = F.expr(
        "transform(anchors, a -> struct(a.x - x_from AS x, a.y - y_from AS y))"
    )
    align_udf = text_udf(
        partial(align_chains, rules), _PASSAGES_TYPE, _ALIGNMENT_BYTES_PER_TASK
    )
    passages = align_udf(slice_words("x"), "source", anchors)
    absolute_positions = {
        name: f"{name} + {name[0]}_from" for name in ("x", "x_end", "y", "y_end")
    }
    pair_cols = "doc_id", "text_hash", "n_words", "source_id"
    return (
        chains.join(load_words("source_id"), "source_id")
        .select(*chains.columns, slice_words("y").alias("source"))
        .repartition(_estimate_num_partitions(chains), "doc_id")
        .join(load_words("doc_id").hint("merge"), "doc_id")
        .withColumn("n_words", F.expr(f"length(words) DIV {WORD_BYTES}"))
        .select(*pair_cols, "x_from", "y_from", F.inline(passages))
        .select(*pair_cols, "edits", *named_columns(**absolute_positions))
        .distinct()
    )


def _find_unresolved_regions(
    seeds: DataFrame, coverage: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find query regions that need a source, and all earlier candidates with their seed classes.

    A region spans the neighbouring seeds of one block, from `low` to `high`. A block's queries and
    candidates are sharded separately. `own` is the region's shard number, and `n_other` is the
    number of shards on the other side.
    """
    query_seeds_udf = text_udf(partial(list_asking_seeds, rules), _POSITIONS_TYPE)
    positions = F.inline(
        query_seeds_udf(F.expr(_EARLIER_MATCHES_SQL), "passages", "n_words")
    )
    region_keys = [
        "doc_id",
        *_BLOCK_KEYS,
        *named_columns(part=f"x DIV {rules.margin + 1}"),
    ]
    is_near = (
        f"known.x <= x + {2 * rules.margin} AND x - {2 * rules.margin} <= known.x_end"
    )
    queries = scratch_table(
        _with_block(coverage.select("doc_id", "passages", positions))
        .withColumn("passages", F.expr(f"filter(passages, known -> {is_near})"))
        .groupBy(*region_keys)
        .agg(
            *named_columns(
                low="min(x)",
                high="max(x)",
                places="collect_set(x)",
                passages="array_distinct(flatten(collect_set(passages)))",
                classes=f"bit_or(shiftleft(1L, y % {BLOCK_WORDS}))",
            )
        )
    )
    queried_blocks = queries.groupBy(_BLOCK_KEYS).agg(
        *named_columns(last_id="max(doc_id)", classes="bit_or(classes)")
    )
    class_mask = f"shiftleft(shiftrightunsigned(-1L, 64 - size), y % {BLOCK_WORDS})"
    candidates = (
        join_side_table(
            _with_block(seeds.select("doc_id", F.inline("shared"))),
            queried_blocks,
            _BLOCK_KEYS,
        )
        .where(f"doc_id < last_id AND classes & {class_mask} != 0")
        .groupBy(*region_keys)
        .agg(*named_columns(low="min(x)", high="max(x + size - 1)", asks="false"))
    )
    regions = scratch_table(
        union_all([candidates, queries.drop("classes").withColumn("asks", F.lit(True))])
    )
    # A query region counts once per eight positions, since repetitive texts cost more to search.
    shard_counts = named_columns(
        n_rows=f"int(ceil(sum(if(asks, ceil(size(places) / 8), 0)) / {_TILE_SIDE}))",
        n_columns=f"int(ceil(count_if(NOT asks) / {_TILE_SIDE}))",
    )
    skewed_blocks = (
        regions.groupBy(_BLOCK_KEYS)
        .agg(*shard_counts)
        .where("greatest(n_rows, n_columns) > 1")
    )
    shard_cols = named_columns(
        own="int(pmod(xxhash64(doc_id, part), greatest(if(asks, n_rows, n_columns), 1)))",
        n_other="greatest(if(asks, n_columns, n_rows), 1)",
    )
    return join_side_table(regions, skewed_blocks, _BLOCK_KEYS, "left").select(
        *regions.columns, *shard_cols
    )


def _search_candidate_sources(
    regions: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """For each query position, return the covering passage from the earliest source that has one.

    Each pair of a block's query and candidate shards forms a tile, including the surrounding words.
    """
    fields = ", ".join(regions.drop("doc_id", "part").columns)
    regions_by_doc = regions.groupBy("doc_id").agg(
        *named_columns(regions=f"collect_list(struct({fields}))")
    )
    slice_bytes = f"(high - start + {rules.seed_words + rules.margin}) * {WORD_BYTES}"
    tile_keys = [*_BLOCK_KEYS, "row", "column"]
    tiles = (
        join_side_table(
            texts, regions_by_doc, ["doc_id"], "inner", "48 + 160 * size(regions)"
        )
        .withColumn("words", text_udf(pack_words, "binary")("text"))
        .select("doc_id", "text_hash", "words", F.inline("regions"))
        .withColumn("start", F.expr(f"greatest(low - {rules.margin}, 0)"))
        .withColumn(
            "words",
            F.expr(f"substring(words, start * {WORD_BYTES} + 1, {slice_bytes})"),
        )
        .where(
            f"length(words) >= {WORD_BYTES} * if(asks, {rules.min_words}, {rules.least_words})"
        )
        .select("*", F.explode(F.expr("sequence(0, n_other - 1)")).alias("other"))
        .select(
            "*",
            *named_columns(row="if(asks, own, other)", column="if(asks, other, own)"),
        )
        .select(
            *tile_keys,
            "asks",
            "doc_id",
            "text_hash",
            "start",
            "words",
            "places",
            "passages",
        )
        .repartition(_estimate_num_partitions(regions), *tile_keys)
        .sortWithinPartitions(tile_keys)
    )
    return (
        map_texts(tiles, partial(search_tiles, rules, tile_keys), _SEED_HITS_SCHEMA)
        .groupBy("doc_id", "text_hash", "place")
        .agg(*named_columns(found="min(struct(source_id, edits, x, x_end, y, y_end))"))
        .select("doc_id", "text_hash", "found.*")
        .distinct()
    )


def _find_candidate_spans(
    seeds: DataFrame, coverage: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return, as seeds, the spans alignment may have missed and all spans that could equal them."""
    request_udf = text_udf(partial(request_stretches, rules), _REQUESTS_TYPE)
    requests_by_class = (
        _with_block(
            coverage.select(
                F.inline(request_udf(F.expr(_EARLIER_MATCHES_SQL), "passages"))
            )
        )
        .groupBy(*_BLOCK_KEYS, *named_columns(first_place="y"))
        .agg(*named_columns(leads="bit_or(leads)"))
    )
    # Merge the requests in each 32-word window to keep the lists short for repetitive texts.
    requests_by_doc = (
        join_side_table(
            _with_block(seeds.select("doc_id", F.inline("shared"))),
            requests_by_class,
            _BLOCK_KEYS,
        )
        .where("y <= first_place AND first_place < y + size")
        .select("doc_id", "leads", *named_columns(x="x + first_place - y"))
        .groupBy("doc_id", *named_columns(place="x | 31"))
        .agg(*named_columns(leads="bit_or(shiftleft(leads, (x | 31) - x))"))
        .groupBy("doc_id")
        .agg(*named_columns(requests="collect_list(struct(place, leads))"))
    )
    requested_texts = join_side_table(
        texts, requests_by_doc, ["doc_id"], "inner", "48 + 32 * size(requests)"
    )
    return map_texts(requested_texts, partial(list_stretches, rules), _SEEDS_SCHEMA)


def _merge_exact_matches(spans: DataFrame, rules: PassageRules) -> DataFrame:
    """Merge overlapping repeated spans that have the same offset between document and source.

    Among spans that start within `min_words` of each other, the first and last cover the rest.
    """
    match = "struct(x, source_id, y - x AS shift)"
    diagonal_keys = ["doc_id", "text_hash", "source_id", "shift"]
    window = Window.partitionBy(diagonal_keys).orderBy("x")
    return (
        _with_first_occurrences(spans)
        .where("source_id < doc_id")
        .groupBy("doc_id", "text_hash", F.expr(f"x DIV {rules.min_words}"))
        .agg(*named_columns(outermost=f"array(min({match}), max({match}))"))
        .select("doc_id", "text_hash", F.inline(F.array_distinct("outermost")))
        .select("*", *over(window, previous="lag(x)"))
        .select("*", *over(window, run=f"count_if(x > previous + {rules.min_words})"))
        .groupBy(*diagonal_keys, "run")
        .agg(*named_columns(x="min(x)", x_end=f"max(x) + {rules.min_words}"))
        .select("*", *named_columns(y="x + shift", y_end="x_end + shift", edits="0"))
        .drop("shift", "run")
    )

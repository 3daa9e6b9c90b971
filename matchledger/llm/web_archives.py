"""Write ZIP-packaged web archives and read them in place, without extraction.

Packages use the WACZ layout: WARC files stored as is under `archive/`, and CDXJ indexes under
`indexes/`. The ZIP directory gives each member's offset and the index gives each record's offset
within it, so any record takes one range read and a large package can be read in parallel.
Executors open packages through PyArrow, which supports shared file systems, HDFS, S3 and GCS.
"""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchledger.functions.expressions import named_columns, total
from matchledger.llm.corpus import map_texts, sanitize_text
from matchledger.llm.kernels.packages import (
    lines_in,
    members_in,
    read_each,
    records_in,
    write_package,
)
from matchledger.llm.kernels.zip_directory import STORED
from matchledger.llm.side_tables import join_side_table
from matchledger.sources import files
from matchledger.sources.scratch import scratch_table
from matchledger.sources.tables import create_literal_df

SPLIT_BYTES = 4 * 2**20
_SPLITS_PER_TASK = 16
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string,"
    " http_status long, content_type string, payload binary, payload_bytes long,"
    " payload_digest string, digest_matches boolean"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_member: int = 100_000,
) -> DataFrame:
    """Eagerly write one record per page to a folder; return each new `package` and its `n_records`.

    The payload is the UTF-8 `html`, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest `page_id` is stored as a
    response and the others as revisits of it. Duplicate rows are written again unchanged, null ids
    rank last, and a null `url` becomes `about:blank`. Existing files are not modified.
    """
    spark = pages.sparkSession
    hashed = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("text"),
    ).withColumn("digest", F.sha2("text", 256))
    originals = (
        hashed.where(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*named_columns(original_id="min(page_id)", n_pages="count(*)"))
        .where("n_pages > 1")
    )
    is_revisit = F.expr(
        "original_id IS NOT NULL AND original_id IS DISTINCT FROM page_id"
    )
    records = join_side_table(
        hashed, originals, ["digest"], "left", "160", uses="n_pages"
    ).select(
        _build_record_id("page_id").alias("record_id"),
        F.when(is_revisit, _build_record_id("original_id")).alias("refers_to"),
        "url",
        "text",
    )
    files.make_folder(spark, folder)
    prefix = f"{files.qualify_path(spark, folder)}/pages-{uuid.uuid4().hex}"
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = partial(write_package, prefix, date, records_per_member)
    return scratch_table(map_texts(records, writer, "package string, n_records long"))


def _build_record_id(page_id_col: str) -> Column:
    return F.format_string(
        "urn:x-page:%s:%s", page_id_col, F.substring("digest", 1, 32)
    )


def extract_page_id(record_id: str | Column) -> Column:
    """Parse the page id in a `record_id` or `refers_to`; null if not from `write_packages`."""
    return F.regexp_extract(record_id, r"^urn:x-page:(-?\d+):", 1).try_cast("long")


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """List the members of the .zip and .wacz files at a path, using only their ZIP directories.

    Columns: `package`, `name`, compression `method`, and the member's `start` and `size` in bytes.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{zip,wacz}")
        .load(path)
    )
    # Unlike the DataFrame's rows, inputFiles() includes zero-byte files, which are corrupt.
    paths = ([unquote(uri)] for uri in listing.inputFiles())
    packages = create_literal_df(spark, paths, "package string")
    return _apply_reader(
        packages, members_in, "name string, method int, start long, size long"
    )


def read_index(members: DataFrame) -> DataFrame:
    """Read the entries of the CDXJ indexes in `members`, skipping lines that aren't entries.

    Columns: `package`, `filename`, `offset`, `length`, `url`, `timestamp`, `mime` and `status`.
    """
    indexes = members.where(F.col("name").rlike(r"\.cdxj?(\.gz)?$"))
    repartitioned = indexes.repartition(
        _estimate_num_partitions(indexes, SPLIT_BYTES), "package", "name"
    )
    entry_schema = "filename string, offset string, length string, url string, mime string, status string"
    entries = _apply_reader(repartitioned, lines_in, "line string").select(
        "package",
        F.regexp_extract("line", r"^\S+ (\d+) ", 1).alias("timestamp"),
        F.from_json(
            F.regexp_extract("line", r"(?s)^\S+ \d+ (\{.*)", 1), entry_schema
        ).alias("entry"),
    )
    return entries.selectExpr(
        "package",
        "substring_index(entry.filename, '/', -1) AS filename",
        "bigint(entry.offset) AS offset",
        "bigint(entry.length) AS length",
        "entry.url",
        "timestamp",
        "entry.mime",
        "entry.status",
    ).dropna(subset=["filename", "offset", "length"])


def read_records(
    spark: SparkSession,
    path: str,
    where: Column | None = None,
    stretch_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the WARC records in the packages at a path; `where` optionally filters them by `url`.

    For an indexed member stored without ZIP compression, only the indexed records that match the
    filter are fetched. Any other member must be scanned sequentially by a single task.

    Columns: `package`, `record_id`, `record_type`, `url`, `date`, `refers_to`, `http_status`,
    `content_type`, `payload`, `payload_bytes`, `payload_digest` (base32 SHA-1) and
    `digest_matches`, which compares it with the declared digest. A revisit has a null payload, and
    the size and digest of the payload it refers to. A corrupt package fails the job.
    """
    predicate = F.lit(True) if where is None else where
    members = scratch_table(list_members(spark, path))
    archives = members.where(F.col("name").rlike(r"\.warc(\.gz)?$")).withColumn(
        "filename", F.substring_index("name", "/", -1)
    )
    index = scratch_table(read_index(members)).withColumn("method", F.lit(STORED))
    join_keys = ["package", "filename", "method"]
    member_cols = ["package", "name", "method"]
    indexed = index.where(predicate).join(archives, join_keys)
    unindexed = archives.join(index.select(*join_keys).distinct(), join_keys, "anti")
    ranges = indexed.select(
        *member_cols, *named_columns(first="start + offset", size="length")
    ).union(unindexed.select(*member_cols, "start", "size"))
    splits = (
        ranges.withColumn("stretch", F.expr(f"first DIV {stretch_bytes}"))
        .repartition(
            _estimate_num_partitions(archives, stretch_bytes), "package", "stretch"
        )
        .groupBy(*member_cols, "stretch")
        .agg(
            *named_columns(
                ranges="collect_list(struct(first AS start, first + size AS end))"
            )
        )
    )
    return _apply_reader(splits, records_in, _RECORD_SCHEMA).where(predicate)


def _estimate_num_partitions(members: DataFrame, split_bytes: int) -> int:
    """Size partitions by the bytes to be read, since the metadata rows themselves are tiny."""
    n_bytes = members.selectExpr(total("size")).first()[0]
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, n_bytes // (split_bytes * _SPLITS_PER_TASK))


def _apply_reader(df: DataFrame, reader: Callable, columns_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(f"package string, {columns_ddl}")
    return df.mapInArrow(partial(read_each, reader, to_arrow_schema(schema)), schema)

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of input
tables. All stages except the last preserve the input schema. Usage:

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.llm.corpus import read_corpus_table
from matchledger.llm.decontamination import drop_contaminated
from matchledger.llm.language import fit_language_model, filter_by_language_score
from matchledger.llm.near_duplicates import drop_near_duplicates
from matchledger.llm.packing import assemble_sequences, pack_documents
from matchledger.llm.personal_data import mask_pii
from matchledger.session import get_spark_session
from matchledger.sources.scratch import scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are also dropped. A null `lang` alone does not drop a row.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and keep the smallest id in each near-duplicate cluster.

    Rows with no words or a null id are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table. Null texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, input_dir, "benchmark"))


def mask_private_details(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholder tags, preserving all rows and null texts."""
    return mask_pii(docs)


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and their position."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_private_details),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Empty input produces an empty result.

    Each stage's output is written as Parquet to the shared scratch directory and read back, so
    losing an executor recomputes at most part of one stage.
    """
    df = read_corpus_table(spark, input_dir, "documents")
    for _, stage in STAGES:
        df = scratch_table(stage(spark, df, input_dir))
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(get_spark_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Queries that run the corpus operators on the tables in a folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.llm.corpus import read_corpus_table
from matchledger.llm.decontamination import find_contamination
from matchledger.llm.kernels.min_max_hash import SimilarityConfig
from matchledger.llm.kernels.recognizers import BASE_KINDS
from matchledger.llm.language import fit_language_model, identify_languages
from matchledger.llm.main_text import extract_main_text
from matchledger.llm.near_duplicates import find_near_duplicates
from matchledger.llm.packing import pack_documents
from matchledger.llm.passages import remove_repeated_passages
from matchledger.llm.personal_data import detect_pii
from matchledger.llm.quality import evaluate_quality
from matchledger.llm.token_counts import count_tokens_by_section, split_lines
from matchledger.llm.web_archives import extract_page_id, read_records, write_packages
from matchledger.sources.scratch import make_scratch_folder


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language. The 25% marked `held_out` are excluded from training."""
    docs = _read_documents(spark, folder)
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per line and per document."""
    return count_tokens_by_section(_read_documents(spark, folder), split_lines())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a near-duplicate group, using four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(shingle_words=4)
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to ZIP packages, read them back and return each record's metadata."""
    package_folder = make_scratch_folder(spark)
    write_packages(read_corpus_table(spark, folder, "pages"), package_folder)
    return read_records(spark, package_folder).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from every page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's PII spans, with counts and a digest for the four base kinds."""

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detect_pii(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that occur in each document."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(_read_documents(spark, folder), benchmark)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the passages that each document repeats from earlier documents."""
    return remove_repeated_passages(_read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against the heuristic rules and its language's perplexity bounds."""
    return evaluate_quality(_read_documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    return pack_documents(_read_documents(spark, folder)).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )

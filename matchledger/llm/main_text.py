"""Extract the main text of web pages using the most common content paths of each host.

Single-page extraction is unreliable: a long comment section can outscore a short article. Pages on
the same host share templates, so each page votes for the DOM path of its best container, such as
`body div.page div.post`, and is then extracted using its host's winning paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.llm.corpus import text_udf, sanitize_text
from matchledger.llm.kernels.page_layout import best_paths, main_texts
from matchledger.llm.side_tables import join_side_table
from matchledger.operators.hot_keys import join_summary
from matchledger.sources.scratch import scratch_table


def _extract_host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def vote_on_paths(
    pages: DataFrame, min_votes: int = 2, min_percent: int = 10
) -> DataFrame:
    """Return each `host` with its winning `paths` and total vote count (`turnout`).

    Paths are ordered by descending vote count, then by path. A path needs at least `min_votes` and
    `min_percent` of its host's votes, so a host can have several templates but never more than
    100 / `min_percent`. Every row with a host and some prose has one vote. Votes are aggregated
    within each task first, so large hosts don't cause skew.
    """
    if min_percent < 1:
        raise ValueError("min_percent must be at least 1")
    best_path = text_udf(best_paths, "string")(sanitize_text("html"))
    page_paths = pages.select(_extract_host().alias("host"), best_path.alias("path"))
    votes = scratch_table(
        page_paths.groupBy("host", "path").agg(*named_columns(votes="count(*)"))
    ).dropna()
    host_totals = votes.groupBy("host").agg(*named_columns(turnout="sum(votes)"))
    return (
        join_summary(votes.where(F.col("votes") >= min_votes), host_totals, ["host"])
        .where(f"100 * votes >= {min_percent} * turnout")
        .groupBy("host")
        .agg(
            *named_columns(
                paths="sort_array(collect_list(struct(-votes AS rank, path))).path",
                turnout="max(turnout)",
            )
        )
    )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, the article's `text` and its `n_chars` for every row.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and hidden elements are
    removed. Character references are decoded, whitespace within a block collapses to one space, and
    blocks are separated by a blank line. A page that is null or has no article yields empty text.

    `host_paths` defaults to `vote_on_paths(pages)`; reusing an earlier crawl's paths saves a pass.
    A page with no host, or no text at its host's paths, falls back to its own best container (the
    first in a tie). Duplicate rows and rows with a null id are processed like any other.
    """
    content_paths = vote_on_paths(pages) if host_paths is None else host_paths
    pages_with_paths = join_side_table(
        pages.select("page_id", "url", "html", _extract_host().alias("host")),
        content_paths.select("host", "paths", "turnout"),
        ["host"],
        "left",
        row_bytes="128 + octet_length(concat_ws(' ', host, paths))",
        uses="turnout",
    )
    text = text_udf(main_texts, "string")(sanitize_text("html"), "paths")
    extracted = pages_with_paths.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))

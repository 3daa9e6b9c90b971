"""Approximate distinct counts and quantiles using fixed-memory sketches."""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns, seconds_between
from matchledger.functions.rules import is_result
from matchledger.models.facts import filter_decided_matches

# 2^15 HyperLogLog registers give a standard error of about 0.6 percent.
SKETCH_BITS = 15
# Pre-merge per-partition sketches into this many buckets so no single task merges them all.
SKETCH_MERGE_BUCKETS = 256
# The rank error of a quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
DELAY_PERCENTILES = (50, 90, 99)


def estimate_active_teams(league: DataFrame) -> DataFrame:
    """Estimate distinct teams and pairings by month, year and overall from monthly HLL sketches."""
    pairing_hash = "xxhash64(least(home_team_id, away_team_id), greatest(home_team_id, away_team_id))"
    sketch_inputs = {
        "hosts": "home_team_id",
        "guests": "away_team_id",
        "pairings": pairing_hash,
    }
    sketch_aggs = {
        name: f"hll_sketch_agg({sql}, {SKETCH_BITS})"
        for name, sql in sketch_inputs.items()
    }
    teams_sketch = "hll_union(hll_union_agg(hosts), hll_union_agg(guests))"
    return (
        filter_decided_matches(league)
        .select(
            "*", *named_columns(share=f"spark_partition_id() % {SKETCH_MERGE_BUCKETS}")
        )
        .groupBy("share", *named_columns(first_day="trunc(kickoff_date, 'MONTH')"))
        .agg(*named_columns(n="count(*)", **sketch_aggs))
        .select(
            "*",
            *named_columns(
                year="left(string(first_day), 4)", month="left(string(first_day), 7)"
            ),
        )
        .rollup("year", "month")
        .agg(
            *named_columns(
                period="coalesce(month, year, 'all')",
                n_results="sum(n)",
                n_teams=f"hll_sketch_estimate({teams_sketch})",
                n_pairings="hll_sketch_estimate(hll_union_agg(pairings))",
            )
        )
        .drop("year", "month")
    )


def estimate_result_delays(stg_matches: DataFrame) -> DataFrame:
    """Estimate percentiles of result latency, in minutes from kickoff to load.

    Returns one row per competition and an overall row with a null code. Only current-season loads
    are included, because past seasons are backfilled long after they were played.
    """
    delay_minutes = f"floor({seconds_between('kickoff_utc', '_loaded_at')} / 60)"
    probabilities = ", ".join(str(percentile / 100) for percentile in DELAY_PERCENTILES)
    quantile_exprs = {
        f"p{p}_minutes": f"quantiles[{i}]" for i, p in enumerate(DELAY_PERCENTILES)
    }
    return (
        stg_matches.where(f"endswith(_source_file, '_matches.json') AND {is_result()}")
        .where("kickoff_utc IS NOT NULL AND _loaded_at IS NOT NULL")
        .select("competition_code", *named_columns(minutes=delay_minutes))
        .rollup("competition_code")
        .agg(
            *named_columns(
                n_results="count(*)",
                quantiles=f"percentile_approx(minutes, array({probabilities}), {QUANTILE_ACCURACY})",
                max_minutes="max(minutes)",
            )
        )
        .select(
            "competition_code",
            "n_results",
            *named_columns(**quantile_exprs),
            "max_minutes",
        )
    )

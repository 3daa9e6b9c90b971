from matchledger.schemas import RAW_MATCHES
from matchledger.sources.tables import read_table
from tests.support.comparing import assert_same_rows


def test_prebucketed_rows_are_written_without_a_shuffle(spark, warehouse, messy_folder):
    bucketed_df = warehouse.write(
        RAW_MATCHES, read_table(spark, messy_folder, RAW_MATCHES)
    )
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "write by bucket")
    try:
        rewritten_df = warehouse.write(RAW_MATCHES, bucketed_df, by_bucket=True)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(rewritten_df, bucketed_df)
    (job_id,) = tracker.getJobIdsForGroup("write by bucket")
    assert len(tracker.getJobInfo(job_id).stageIds) == 1

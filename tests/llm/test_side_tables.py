import pytest
from pyspark.sql import DataFrame

from matchledger.llm.side_tables import broadcast_if_fits, join_side_table
from tests.llm.support import broadcast_limit, documents, collect_sorted_tuples

# Broadcast limits that fit the whole side table, its hot-key rows plus a prefilter, and nothing.
ROOMY, TIGHT, NONE = 2**20, 1600, 0
EXPECTED_SHUFFLED_ROWS = {
    (ROOMY, None): [0],
    (TIGHT, "uses"): range(99, 150),
    (TIGHT, None): range(1100, 1150),
    (NONE, None): [3300],
}


@pytest.fixture(scope="module")
def texts(spark) -> DataFrame:
    ids = [*range(2000), *[20] * 1000, *[None] * 300]
    return documents(
        spark, [(f"text {key}", key) for key in ids], "text string, n_id int"
    )


@pytest.fixture(scope="module")
def side(spark) -> DataFrame:
    """Return a side table with every twentieth ID, including unmatched, duplicate and null keys."""
    ids_df = spark.range(0, 2200, 20).union(spark.sql("VALUES (40L), (NULL)"))
    return ids_df.selectExpr(
        "id AS n_id", "array(id) AS facts", "if(id = 20, 1001, 1) AS uses"
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count rows written by hash-partitioned shuffles that include `column`."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    count = 0
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
        is_hash_exchange = node.simpleString(9).startswith("Exchange hashpartitioning")
        if is_hash_exchange and column in node.schema().fieldNames():
            count += node.metrics().apply("shuffleRecordsWritten").value()
    return count


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit, uses", EXPECTED_SHUFFLED_ROWS)
def test_all_join_strategies_match_standard_join(spark, texts, side, how, limit, uses):
    columns = texts.columns + (["facts", "uses"] if how in ("inner", "left") else [])
    with broadcast_limit(spark, limit):
        joined_df = join_side_table(texts, side, ["n_id"], how, uses=uses)
        assert joined_df.columns == columns
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            texts.join(side, "n_id", how), *columns
        )


@pytest.mark.parametrize("limit, uses", EXPECTED_SHUFFLED_ROWS)
def test_shuffles_text_rows_only_when_required(spark, texts, side, limit, uses):
    with broadcast_limit(spark, limit):
        joined_df = join_side_table(texts, side, ["n_id"], "left", uses=uses)
        assert (
            count_shuffled_rows(joined_df, "text")
            in EXPECTED_SHUFFLED_ROWS[limit, uses]
        )


def test_handles_empty_tables_and_rejects_unsupported_join_types(spark, texts, side):
    with broadcast_limit(spark, TIGHT):
        assert (
            join_side_table(texts.limit(0), side, ["n_id"], "left", uses="uses").count()
            == 0
        )
        assert join_side_table(texts, side.limit(0), ["n_id"], "anti").count() == 3300
    with pytest.raises(ValueError, match="how must be"):
        join_side_table(texts, side, ["n_id"], "full")


def test_adds_broadcast_hint_only_within_size_limit(spark, capsys):
    for max_bytes, expect_hint in (640, True), (639, False):
        with broadcast_limit(spark, max_bytes):
            broadcast_if_fits(spark.range(10), "64").explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint

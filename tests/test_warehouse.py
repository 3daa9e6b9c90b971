"""Warehouse commits are atomic across tables."""

from dataclasses import replace

import pytest

from matchledger.operators.changes import build_replace_changes
from matchledger.schemas import SchemaMismatchError, Table
from matchledger.sources.tables import read_competition_list
from matchledger.sources.warehouse import MAX_FOLDERS, ConcurrentCommitError, Warehouse
from tests.support.comparing import assert_same_rows
from tests.support.samples import make_dataframe

SCORES = Table("test", "scores", ("id",), "id int, score int")


def scores(spark, scores_by_id: dict):
    return make_dataframe(
        spark,
        SCORES,
        [{"id": key, "score": score} for key, score in scores_by_id.items()],
    )


def test_uncommitted_writes_are_not_visible_to_other_readers(spark, warehouse):
    warehouse.write(SCORES, scores(spark, {1: 1}))
    assert Warehouse(spark, warehouse.root).read(SCORES).isEmpty()
    warehouse.commit()
    assert_same_rows(
        Warehouse(spark, warehouse.root).read(SCORES), scores(spark, {1: 1})
    )


def test_reader_has_snapshot_isolation(spark, warehouse):
    warehouse.write(SCORES, scores(spark, {1: 1}))
    warehouse.commit()
    reader = Warehouse(spark, warehouse.root)
    warehouse.write(SCORES, scores(spark, {1: 2}))
    warehouse.commit()
    assert_same_rows(reader.read(SCORES), scores(spark, {1: 1}))
    assert warehouse.unused_folders() == [reader.locate(*reader.folders(SCORES))]


def test_concurrent_commit_is_rejected(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.commit()
    with pytest.raises(ConcurrentCommitError):
        concurrent_writer.commit()


def test_write_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(
        SchemaMismatchError, match=r"score \(wrong_type\), note \(unexpected\)"
    ):
        warehouse.write(SCORES, spark.sql("SELECT 1 AS id, 1L AS score, '' AS note"))
    assert not warehouse.has(SCORES)


def test_read_and_patch_reject_stored_schema_mismatch(spark, warehouse):
    warehouse.write(replace(SCORES, ddl="id int"), spark.sql("SELECT 1 AS id"))
    with pytest.raises(SchemaMismatchError, match="missing"):
        warehouse.read(SCORES)
    with pytest.raises(SchemaMismatchError, match="missing"):
        warehouse.patch(SCORES, build_replace_changes(scores(spark, {1: 1})))


@pytest.mark.parametrize(("size", "is_rewritten"), [(10, True), (20_000, False)])
def test_patch_compaction_rewrites_only_small_tables(
    spark, warehouse, size, is_rewritten
):
    expected = {key: key for key in range(size)}
    warehouse.write(SCORES, scores(spark, expected))
    (base_folder,) = warehouse.folders(SCORES)
    for step in range(MAX_FOLDERS):
        upserts = {-1 - step % 3: step}
        deletes = {step: expected.pop(step)}
        expected |= upserts
        warehouse.patch(
            SCORES,
            build_replace_changes(scores(spark, upserts), scores(spark, deletes)),
        )
    assert len(warehouse.folders(SCORES)) == (1 if is_rewritten else 2)
    assert (base_folder in warehouse.folders(SCORES)) != is_rewritten
    assert_same_rows(warehouse.read(SCORES), scores(spark, expected))


def test_compaction_preserves_appended_rows(spark, warehouse):
    warehouse.append(SCORES, scores(spark, {key: key for key in range(20_000)}))
    for step in range(MAX_FOLDERS):
        warehouse.append(SCORES, scores(spark, {step: step}))
    assert len(warehouse.folders(SCORES)) == 2
    assert warehouse.read(SCORES).count() == 20_000 + MAX_FOLDERS


def test_read_competition_list_preserves_string_values(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text(
        'competition_code,competition_name\n007," A, ""the""\nfirst "\nB, Łódź \nC,\n'
    )
    names_by_code = dict(read_competition_list(spark, str(path)).collect())
    assert names_by_code == {"007": ' A, "the"\nfirst ', "B": " Łódź ", "C": None}


def test_read_competition_list_rejects_header_mismatch(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text("competition_name,competition_code\nFirst,AA\n")
    with pytest.raises(Exception, match="header"):
        read_competition_list(spark, str(path)).collect()

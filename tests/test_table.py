import pytest
from pyspark.sql.functions import col, expr

from formcast.operators.keyed import KeyFilter
from formcast.schemas import GAMES, WAREHOUSE_TABLES, TableSpec
from formcast.sources import table as tables
from formcast.sources.files import ConcurrentWriteError, VersionedDocument
from formcast.sources.table import ConstraintViolation, Table, TableNotFound
from tests.builders import (
    date_at_offset,
    create_table_df,
    make_game_row,
    collect_sorted_rows,
    write_table,
)

COLUMN_TYPES = {"day": "date", "id": "string", "value": "int"}
UNPARTITIONED_SPEC = TableSpec("flat", COLUMN_TYPES, key=("day", "id"))
PARTITIONED_SPEC = TableSpec("dated", COLUMN_TYPES, key=("day", "id"), partition="day")
EXISTING_ROWS = [
    (date_at_offset(0), "a", 1),
    (date_at_offset(1), "a", 1),
    (date_at_offset(1), "c", 5),
]


@pytest.fixture(params=["flat", "dated", "flat adopted", "dated adopted"])
def table(request, spark, tmp_path):
    spec = PARTITIONED_SPEC if "dated" in request.param else UNPARTITIONED_SPEC
    seeded_table = Table(spark, spec, str(tmp_path / "a table"))
    if "adopted" in request.param:
        create_table_df(spark, spec, EXISTING_ROWS).write.parquet(
            str(tmp_path / "outside")
        )
        seeded_table.create(adopt=str(tmp_path / "outside"))
    else:
        seeded_table.append(create_table_df(spark, spec, EXISTING_ROWS))
    return seeded_table


def create_batch_df(table, *rows):
    return create_table_df(table.spark, table.spec, rows)


def test_insert_new_preserves_existing_rows(table):
    batch_df = create_batch_df(
        table, (date_at_offset(1), "a", 2), (date_at_offset(1), "b", 3)
    )
    assert collect_sorted_rows(
        table.insert_new(batch_df, KeyFilter(batch_df, "id")).rows
    ) == [(date_at_offset(1), "b", 3)]
    assert table.insert_new(batch_df).count == 0
    assert collect_sorted_rows(table.read()) == sorted(
        [*EXISTING_ROWS, (date_at_offset(1), "b", 3)]
    )


def test_upsert_overwrites_matching_rows_even_with_nulls(table):
    batch_df = create_batch_df(
        table,
        (date_at_offset(1), "a", None),
        (date_at_offset(1), "b", 3),
        (date_at_offset(2), "a", 4),
    )
    expected = [
        (date_at_offset(0), "a", 1),
        (date_at_offset(1), "a", None),
        (date_at_offset(1), "b", 3),
        (date_at_offset(1), "c", 5),
        (date_at_offset(2), "a", 4),
    ]
    for expected_replaced in (1, 3):
        result = table.upsert(batch_df)
        assert (result.count, result.replaced) == (3, expected_replaced)
        assert collect_sorted_rows(table.read()) == expected


def test_upsert_does_not_rewrite_files_without_matching_keys(table):
    version_before = table.version()
    table.upsert(
        create_batch_df(table, (date_at_offset(1), "x", 1), (date_at_offset(1), "y", 1))
    )
    table.upsert(create_batch_df(table, (date_at_offset(1), "x", 2)))
    version_after = table.version()
    assert set(version_before.folders) <= set(version_after.folders)
    assert (version_after.adopted, version_after.superseded) == (
        version_before.adopted,
        [],
    )
    assert collect_sorted_rows(table.read()) == [
        *EXISTING_ROWS,
        (date_at_offset(1), "x", 2),
        (date_at_offset(1), "y", 1),
    ]


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_single_row_upsert_rewrites_only_one_file(spark, tmp_path, monkeypatch, spec):
    monkeypatch.setattr(tables, "MAX_FILE_ROWS", 10)
    table = Table(spark, spec, str(tmp_path / "wide"))
    rows = [(date_at_offset(0), f"{n:03d}", n) for n in range(100)]
    table.append(create_table_df(spark, spec, rows).coalesce(1))
    start_version = table.version().number
    table.upsert(create_batch_df(table, (date_at_offset(0), "042", -1)))
    assert table.read_since(start_version).filter("is_new").count() == 10
    assert collect_sorted_rows(table.read()) == [
        *rows[:42],
        (date_at_offset(0), "042", -1),
        *rows[43:],
    ]


def test_delete_removes_only_matching_keys(table):
    keys_df = create_batch_df(
        table, (date_at_offset(1), "a", None), (date_at_offset(5), "a", None)
    )
    assert [table.delete(keys_df), table.delete(keys_df)] == [1, 0]
    assert collect_sorted_rows(table.read()) == [EXISTING_ROWS[0], EXISTING_ROWS[2]]


def test_merge_folders_limits_folder_count_and_skips_large_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 3)
    table = Table(spark, UNPARTITIONED_SPEC, str(tmp_path / "busy"))
    (large_folder,) = table.append(
        spark.range(20_000).selectExpr("current_date() day", "uuid() id", "0 value")
    ).folders
    for batch_id in range(8):
        table.append(
            create_batch_df(table, (date_at_offset(0), str(batch_id), 1)),
            tag=f"batch {batch_id}",
        )
        table.merge_folders()
        assert (
            large_folder in table.version().folders
            and len(table.version().folders) <= 3
        )
    assert table.read().selectExpr("count(*)", "sum(value)").first() == (20_008, 8)
    assert table.version().tag == "batch 7"


def test_empty_or_failed_write_leaves_table_unchanged(table):
    version_before = table.version()
    assert (
        table.upsert(create_batch_df(table)).count
        == table.append(create_batch_df(table)).count
        == 0
    )
    batch_df = create_batch_df(
        table, (date_at_offset(1), "a", 2), (date_at_offset(1), "b", 3)
    ).repartition(2)
    failing_df = batch_df.withColumn(
        "value", expr("if(id = 'b', raise_error('task died'), value)")
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="task died"):
            write(failing_df)
    with pytest.raises(ConstraintViolation):
        table.append(create_batch_df(table, (None, "b", 3)))
    assert table.version() == version_before
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") * 2))
    table.compact()
    assert collect_sorted_rows(table.read(), "value") == [(2,), (2,), (10,)]
    table.truncate()
    assert (table.read().count(), table.read().dtypes) == (
        0,
        list(COLUMN_TYPES.items()),
    )
    assert collect_sorted_rows(snapshot_df) == EXISTING_ROWS


@pytest.mark.parametrize("table", ["dated", "dated adopted"], indirect=True)
def test_replace_dates_clears_listed_partitions_without_new_rows(table):
    table.replace_dates(
        create_batch_df(table, (date_at_offset(2), "z", 9)),
        [date_at_offset(1), date_at_offset(2)],
    )
    assert collect_sorted_rows(table.read()) == [
        (date_at_offset(0), "a", 1),
        (date_at_offset(2), "z", 9),
    ]


@pytest.mark.parametrize("table", ["flat"], indirect=True)
def test_concurrent_write_conflict_rejects_later_commit(table):
    with pytest.raises(ConcurrentWriteError):
        table.replace(
            create_batch_df(table),
            check=lambda _: table.append(
                create_batch_df(table, (date_at_offset(3), "q", 1))
            ),
        )
    assert collect_sorted_rows(table.read()) == [
        *EXISTING_ROWS,
        (date_at_offset(3), "q", 1),
    ]


@pytest.mark.parametrize("table", ["dated"], indirect=True)
def test_folder_is_unused_after_all_its_partitions_are_replaced(table):
    initial_folder = table.version().folders[0].partition("/")[0]
    table.replace_dates(create_batch_df(table, (date_at_offset(0), "z", 9)), [])
    assert table.unused_folders() == []
    table.replace_dates(create_batch_df(table, (date_at_offset(1), "z", 9)), [])
    assert table.unused_folders() == [f"{table.path}/data/{initial_folder}"]


def test_reading_missing_path_raises_table_not_found(spark, tmp_path):
    with pytest.raises(TableNotFound):
        Table(spark, UNPARTITIONED_SPEC, str(tmp_path / "nowhere")).read()


def test_finds_latest_revision_for_any_revision_count(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    for revision in range(1, 20):
        assert document.latest() == revision - 1
        document.publish(revision, bytes([revision]))
    assert document.read(7) == bytes([7])


def test_create_tables_is_idempotent(warehouse):
    write_table(warehouse, GAMES, [make_game_row("001", 0)])
    assert warehouse.create_tables() == []
    for spec in WAREHOUSE_TABLES:
        assert warehouse.read(spec).dtypes == list(spec.types.items())
        assert warehouse.read(spec).count() == (spec is GAMES)
    with pytest.raises(ConstraintViolation):
        write_table(warehouse, GAMES, [{"game_id": "undated"}])

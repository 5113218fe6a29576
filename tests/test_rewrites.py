"""Test that an upsert replacing most of a large table shuffles only the keys of replaced rows, not their values."""

import pytest

from formcast.schemas import TableSpec
from formcast.sources import table as tables
from formcast.sources.table import ConstraintViolation, Table
from tests.builders import date_at_offset, create_table_df, collect_sorted_rows

COLUMN_TYPES = {"day": "date", "id": "string", "value": "string"}
NOTES_SPEC = TableSpec("notes", COLUMN_TYPES, key=("day", "id"), partition="day")
STORED_ROWS, VALUE_BYTES = 2000, 512


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 5)
    return Table(spark, NOTES_SPEC, str(tmp_path / "notes"))


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("staying", [0, 3, 40])
def test_upsert_does_not_shuffle_values_of_replaced_rows(spark, table, staying):
    hash_exprs = ", ".join(f"sha2(concat(id, '{salt}'), 512)" for salt in "abcd")
    existing_df = spark.range(STORED_ROWS, numPartitions=2).selectExpr(
        f"DATE '{date_at_offset(0)}'", "string(id)", f"concat({hash_exprs})"
    )
    table.append(existing_df.toDF(*COLUMN_TYPES))
    upsert_rows = [
        (date_at_offset(0), str(i), "new") for i in range(staying, STORED_ROWS + 1)
    ]
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert (
        table.upsert(create_table_df(spark, NOTES_SPEC, upsert_rows)).replaced
        == STORED_ROWS - staying
    )
    assert (
        0
        < get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < STORED_ROWS * VALUE_BYTES / 2
    )
    assert collect_sorted_rows(table.read()) == sorted(
        collect_sorted_rows(existing_df.filter(f"int(id) < {staying}")) + upsert_rows
    )


def test_upsert_raises_instead_of_dropping_existing_row_with_null_key(
    spark, table, tmp_path
):
    rows = [(date_at_offset(0), str(i), "old") for i in range(9)]
    create_table_df(
        spark, NOTES_SPEC, [*rows, (date_at_offset(0), None, "old")]
    ).coalesce(1).write.parquet(str(tmp_path / "outside"))
    table.create(adopt=str(tmp_path / "outside"))
    with pytest.raises(ConstraintViolation):
        table.upsert(create_table_df(spark, NOTES_SPEC, rows))
    assert table.read().count() == 10

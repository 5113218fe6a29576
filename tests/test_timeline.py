import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lag, lead

from formcast.operators.timeline import MIN_SEGMENT_ROWS_SETTING, Timeline
from tests.builders import collect_sorted_rows

ROW_COUNT = 6000
ORDER_COLUMNS = ["day", "name"]


@pytest.fixture(
    params=[(1, 64), (500, 8), (10**6, 8)],
    ids=["shortest segments", "sampled segments", "uncut"],
)
def events(request, spark, configure):
    """Return events skewed by entity.

    Entity 0 has a third of the rows, all on one day. Entity 1 has a sixth, spread over many days.
    The remaining entities have a few rows each.
    """
    configure(
        dict(
            zip(
                [MIN_SEGMENT_ROWS_SETTING, "spark.sql.shuffle.partitions"],
                request.param,
            )
        )
    )
    return spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE id % 700 - 350 END AS entity",
        "date_add(DATE '2025-01-01', if(id % 3 = 0, 5, int(id % 41))) AS day",
        "concat(elt(int(id % 4) + 1, 'é', '\"', '𝄞', 'ﬀ'), hash(id), '/', id) AS name",
        "if(id % 11 = 0, NULL, id) AS value",
    )


def frames(window):
    return {
        "behind": F.sum("value").over(window.rowsBetween(-32, -1)),
        "previous": lag("name").over(window),
        "ahead": lead("name", 3).over(window),
    }


def test_segmented_windows_match_native_windows(events):
    expected_df = events.withColumns(
        frames(Window.partitionBy("entity").orderBy(*ORDER_COLUMNS))
    )
    assert collect_sorted_rows(
        Timeline(events, ["entity"], ORDER_COLUMNS).with_window(
            frames, before=32, after=3
        )
    ) == collect_sorted_rows(expected_df)


def test_row_numbers_follow_global_sort_order(events):
    numbered_rows = collect_sorted_rows(
        Timeline(events, ["day"], ["name"]).with_row_number("row_no"),
        *ORDER_COLUMNS,
        "row_no",
    )
    assert [row_no for _, _, row_no in numbered_rows] == list(range(1, ROW_COUNT + 1))


def test_middle_rows_give_exact_median_with_duplicate_values(events):
    sizes_df = events.withColumn(
        "size", expr("double(least(pmod(hash(name), 1000), 450 + 500 * entity))")
    )
    middle_rows_df = Timeline(sizes_df, ["entity"], ["size", "name"]).middle_rows()
    sizes_by_entity = sizes_df.groupBy("entity").agg(collect_list("size")).collect()
    expected = sorted(
        (entity, statistics.median(sizes)) for entity, sizes in sizes_by_entity
    )
    assert collect_sorted_rows(middle_rows_df.groupBy("entity").avg("size")) == expected


def test_segmented_windows_support_arbitrary_frame_sizes(events):
    def build_wide_frame_columns(window):
        return {"around": F.sum("value").over(window.rowsBetween(-70, 33))}

    expected_df = events.withColumns(
        build_wide_frame_columns(Window.partitionBy("entity").orderBy(*ORDER_COLUMNS))
    )
    assert collect_sorted_rows(
        Timeline(events, ["entity"], ORDER_COLUMNS).with_window(
            build_wide_frame_columns, before=70, after=33
        )
    ) == collect_sorted_rows(expected_df)


def test_segment_boundary_count_does_not_grow_with_row_count(spark, configure):
    configure({MIN_SEGMENT_ROWS_SETTING: 1})
    for row_count in (100_000, 3_000_000):
        single_entity_df = spark.range(row_count).withColumn(
            "entity", expr("int(id < 0)")
        )
        assert 16 <= len(Timeline(single_entity_df, ["entity"], ["id"]).cuts) <= 48

from formcast.schemas import PREDICTIONS, STATS
from formcast.streaming.runner import Runner
from tests.builders import write_landing_records, make_stats_row


def test_cached_batch_does_not_store_file_name_per_row(landing, tmp_path):
    write_landing_records(
        landing, STATS, [make_stats_row(str(i // 10), i) for i in range(5000)]
    )
    batch_metrics = []

    def record_batch_metrics(batch):
        counts = [batch.rows(spec).count() for spec in (PREDICTIONS, STATS)]
        latest_rdd_info = max(
            landing.spark.sparkContext._jsc.sc().getRDDStorageInfo(),
            key=lambda rdd_info: rdd_info.id(),
        )
        batch_metrics.append((counts, latest_rdd_info.memSize()))

    Runner(landing, str(tmp_path / "checkpoint")).start(
        [PREDICTIONS, STATS], record_batch_metrics
    ).awaitTermination()
    ((counts, cached_bytes),) = batch_metrics
    assert counts == [0, 5000]
    assert cached_bytes < 5000 * 150

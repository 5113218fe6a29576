"""Streaming jobs that update tables as files arrive.

Box scores can arrive weeks late and must still be processed, so no stream uses a watermark. State is stored in
warehouse tables rather than on the executors, where a single high-volume player would skew one task. Each
micro-batch is an idempotent batch job, which together with checkpointing gives exactly-once results.
"""

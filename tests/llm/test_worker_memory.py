"""Spark reuses Python workers, so memory retained by one step is unavailable to all later steps and jobs."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa

from formcast.llm import frames, queries
from formcast.llm.tokens import TextEncoder


def get_rss_mb():
    return (
        int(Path("/proc/self/statm").read_text().split()[1])
        * os.sysconf("SC_PAGE_SIZE")
        >> 20
    )


def run_in_subprocess(func):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(func).result()


def growth_over_four_further_encoders():
    # Generate words from random letters so that nearly all are unique.
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (80_000, 12), np.uint8
    )
    letters[:, 0] = ord(" ")
    texts = pa.array([letters.tobytes().decode()])
    rss_samples = []
    for _ in range(6):
        TextEncoder(Path(queries.tokenizer_file()).read_text("utf-8")).encode(texts)
        rss_samples.append(get_rss_mb())
    return rss_samples[-1] - rss_samples[1]


def growth_over_a_batch_that_frees_120_mb():
    retained_blocks = []

    def fragment_heap(values):
        blocks = [np.ones(8_000) for _ in range(2_000)]
        retained_blocks.extend(blocks[::-100])
        return values

    values = pa.array([1, None])
    udf_func = frames.make_arrow_udf(fragment_heap, pa.int64()).func
    rss_before = get_rss_mb()
    assert udf_func(values) == values
    return get_rss_mb() - rss_before


def test_encoders_do_not_leak_memory(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    monkeypatch.setenv("RAYON_NUM_THREADS", "8")
    assert run_in_subprocess(growth_over_four_further_encoders) < 50


def test_arrow_udf_releases_freed_memory_to_os():
    assert run_in_subprocess(growth_over_a_batch_that_frees_120_mb) < 50

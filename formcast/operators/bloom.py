"""A Bloom filter, capped at a few megabytes, for membership tests against sets too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

MAX_FILTER_BYTES = 4 * 1024 * 1024
# Above this count there are fewer than two bits per value, and most non-members would be false positives.
MAX_FILTER_VALUES = 4 * MAX_FILTER_BYTES

_BYTES_PER_VALUE = 2
# Offsets of the three 6-bit hash fields that select a value's bits within one 64-bit word.
_BIT_FIELDS = (46, 52, 58)


def build_bloom_filter(values_df: DataFrame, count: int) -> Callable[[Column], Column]:
    """Build a membership predicate for a column of ``count`` values, with no false negatives and about 1% false positives.

    Above two million values the filter size is capped and the false positive rate rises. Only the bitset is collected.
    """
    (field,) = values_df.schema
    words = np.zeros(
        math.ceil(min(max(count, 1) * _BYTES_PER_VALUE, MAX_FILTER_BYTES) / 8), np.int64
    )

    def get_word_index_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value.try_cast(field.dataType))
        shifts = [
            shiftright(hashed, offset).bitwiseAND(63).cast("int")
            for offset in _BIT_FIELDS
        ]
        masks = [
            call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
        ]
        return pmod(hashed, len(words)).cast("int"), reduce(
            lambda left, right: left.bitwiseOR(right), masks
        )

    word_masks = values_df.select(*get_word_index_and_mask(values_df[field.name])).toDF(
        "word", "bits"
    )
    word_masks = word_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    # Pass the bitset as a scalar subquery; a literal would be printed in full in every query plan string.
    bitset_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    bitset_df = values_df.sparkSession.createDataFrame(bitset_table)

    def might_contain(value: Column) -> Column:
        word_index, mask = get_word_index_and_mask(value)
        return bitwise_not(get(bitset_df.scalar(), word_index)).bitwiseAND(mask) == 0

    return might_contain

"""Corpus operators with production settings, exposed as ``(spark, data_dir)`` functions, and digests of their output.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Texts and token ids are reported as digests, so runs can be compared without transferring the data.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    nvl,
    octet_length,
    regexp_replace,
    sha2,
    size,
    substring_index,
    transform,
    trim,
)

from formcast.llm.batches import split_batches
from formcast.llm.chat import (
    CHATML,
    ChatTemplate,
    format_turns,
    join_turns,
    parse_turns,
    unescape,
)
from formcast.llm.decontamination import find_contamination
from formcast.llm.embeddings import group_near_duplicate_vectors
from formcast.llm.frames import map_batches, stored
from formcast.llm.language import fit_profiles, identify_languages
from formcast.llm.minhash import MinHashSettings, group_near_duplicates
from formcast.llm.packing import chunk_documents, pack_chunks
from formcast.llm.quality import classify_quality
from formcast.llm.substrings import remove_repeated_passages
from formcast.llm.wrappers import extract_main_text

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "problems": pa.string(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its position in a training sequence."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the two thirds that are not ``held_out``."""
    is_held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "lang", "text"
    )
    predictions = identify_languages(docs, fit_profiles(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count the words in 50-word passages duplicated from an earlier document and hash the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(nvl("text", lit("")), r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count the words in 10-grams shared with benchmark items and hash the matched item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, training on documents labelled good and not toxic."""
    trusted = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return classify_quality(read_table(spark, data_dir, "documents"), trusted)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at a cosine similarity of at least 0.95, and its near-duplicate group."""
    return group_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their five-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashSettings(percent=85)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def capture_index(records: DataFrame, page_id: Column) -> DataFrame:
    """Index response and revisit records: page id, full payload size and digest, and the original page of a revisit."""
    captures = records.filter("record_type IN ('response', 'revisit')").select(
        page_id.alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        nvl("refers_to", "record_id").alias("holder"),
    )
    captures = stored(captures, "captures")
    responses = captures.filter("record_type = 'response'").selectExpr(
        "holder", "page_id AS original", "payload_bytes"
    )
    resolved = captures.drop("payload_bytes").join(responses, "holder", "left")
    refers_to = expr("if(record_type = 'revisit', original, NULL) AS refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = CHATML, max_turns: int = 1024
) -> DataFrame:
    """Format conversations, then hash the turns parsed back from the output and the text included in the loss.

    Partial digests cannot be merged, so the parts of a long conversation are hashed incrementally, in order.
    """
    parts = join_turns(format_turns(turns, template, max_turns), max_turns)
    rendered = array_join("segments.text", "")
    lines = transform(
        parse_turns(rendered, template),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    loss_text = unescape(
        array_join(F.filter("segments", lambda segment: segment.loss)["text"], "")
    )
    parsed = parts.select(
        "conv_id",
        "part",
        lines.alias("lines"),
        loss_text.alias("trained"),
        length(rendered).alias("chars"),
        "problems",
    )
    return map_batches(
        parsed.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_conversations,
        _CHAT_DIGEST_SCHEMA,
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_batches(batches, "trained", 1 << 16)
        for row in batch.to_pylist()
    )
    digests = (
        (conv_id, *_digest_parts(parts))
        for conv_id, parts in groupby(rows, itemgetter("conv_id"))
    )
    for digest_rows in batched(digests, 4096):
        yield pa.record_batch(
            [list(column) for column in zip(*digest_rows)], _CHAT_DIGEST_SCHEMA
        )


def _digest_parts(parts: Iterator[dict]) -> tuple:
    turns_hash = sha256()
    loss_hash = sha256()
    problems = set()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update("".join(part["lines"]).encode())
        loss_hash.update(part["trained"].encode())
        n_turns = n_turns + len(part["lines"])
        loss_chars = loss_chars + len(part["trained"])
        formatted_chars += part["chars"]
        problems.update(part["problems"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        ",".join(sorted(problems)),
    )

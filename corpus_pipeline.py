"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus's Parquet tables. All but
the last return the ``documents`` schema: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Extra columns
are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from formcast.llm.decontamination import find_contamination
from formcast.llm.frames import stored
from formcast.llm.language import (
    drop_language_outliers,
    fit_profiles,
    identify_languages,
)
from formcast.llm.minhash import drop_near_duplicates
from formcast.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from formcast.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    read_table,
    tokenizer_file,
)
from formcast.llm.substrings import remove_repeated_passages
from formcast.session import build_session

MIN_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the existing labels, set ``lang`` to the prediction, and drop low-confidence rows.

    Null texts, texts without letters and outliers for their predicted language are dropped. If no document has a
    language label, the input is returned unchanged.
    """
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return docs
    predictions = identify_languages(_wrap_rows(docs), profiles).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    # Materialize between the steps: in a single task, each would need its own Python worker and copy of the profiles.
    labelled = stored(predictions.select("given", "lang_pred"), "languages")
    filtered = drop_language_outliers(
        labelled.withColumn("text", col("given.text")), profiles
    )
    return filtered.select(
        col("given").withField("lang", col("lang_pred")).alias("given")
    ).select("given.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest id in each cluster.

    Rows with null ids are dropped, each retained id yields one row, and texts without words are singleton clusters.
    """
    return drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a lower id.

    Documents that have all their words removed are dropped. Null texts are kept.
    """
    metadata = struct("*").withField("text", lit(None).cast("string"))
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias("given"))
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("given.n_chars"))
    updated_row = (
        col("given").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .select(updated_row.alias("given"))
        .select("given.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or a shorter item in full. Null texts are kept."""
    flagged = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("given.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and source documents.

    A null text is encoded as just the end-of-document token.
    """
    chunks = chunk_documents(docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return assemble_sequences(pack_chunks(chunks, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("minhash_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so an operator's output columns cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("given"))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )

import pytest
from pyspark.sql.functions import lit

from formcast.llm import queries
from formcast.llm.decontamination import find_contamination
from formcast.llm.language import fit_profiles, identify_languages
from formcast.llm.packing import chunk_documents
from formcast.llm.substrings import remove_repeated_passages
from formcast.llm.wrappers import extract_main_text
from tests.llm.corpus import create_documents_df

# Synthetic invalid UTF-8 for string columns: Latin-1, truncated multi-byte sequences and a lone surrogate.
INVALID_UTF8_TEXTS = [
    b"caf\xe9 au lait, s'il vous pla\xeet",
    b"it costs 5 \xe2\x82 today \xf0\x9f",
    b"\x80 half \xed\xa0\x80",
]


def create_labelled_df(spark, texts):
    binary_df = create_documents_df(spark, enumerate(texts), "doc_id long, text binary")
    return binary_df.selectExpr(
        "doc_id", "string(text) AS text", "string(doc_id) AS lang"
    )


def languages(docs):
    return identify_languages(docs, fit_profiles(docs)).drop("text")


def pieces(docs):
    return chunk_documents(docs, queries.tokenizer_file(), 8, queries.END_OF_DOCUMENT)


def main_texts(docs):
    return extract_main_text(
        docs.selectExpr(
            "doc_id AS page_id", "'http://a.example/' AS url", "text AS html"
        )
    )


@pytest.mark.parametrize("operator", [languages, pieces, main_texts])
def test_invalid_utf8_is_decoded_as_replacement_characters(spark, operator):
    sanitized = [text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS]
    assert sorted(
        operator(create_labelled_df(spark, INVALID_UTF8_TEXTS)).collect()
    ) == sorted(operator(create_labelled_df(spark, sanitized)).collect())


def test_passages_with_invalid_utf8_still_match(spark):
    docs = create_labelled_df(
        spark, [*INVALID_UTF8_TEXTS, b"again " + INVALID_UTF8_TEXTS[0]]
    )
    deduplicated_df = remove_repeated_passages(docs, window=6).orderBy("doc_id")
    assert [
        n_removed for (n_removed,) in deduplicated_df.select("n_removed").collect()
    ] == [0, 0, 0, 6]
    contamination_df = find_contamination(
        docs, docs.filter("doc_id = 0").withColumn("item_id", lit(1))
    ).orderBy("doc_id")
    assert [n_hit for (n_hit,) in contamination_df.select("n_hit").collect()] == [
        7,
        0,
        0,
        7,
    ]

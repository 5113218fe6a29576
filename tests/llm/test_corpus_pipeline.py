from collections import Counter

import pytest

import corpus_pipeline
from formcast.llm.frames import stored
from formcast.llm.queries import read_table
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    get_final_plan,
    prose,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "spans",
    "given",
    "row",
    "kept",
    "n_words",
    "n_removed",
    "contaminated",
]


def create_corpus_df(spark, rows):
    docs = create_documents_df(
        spark,
        [(n, text, "xx", "made up", len(text or "") or None) for n, text in rows],
        DOCUMENTS_SCHEMA,
    )
    return docs.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    passage = prose("passage", 60)
    question = prose("question", 14)
    create_documents_df(
        spark, [(1, " ".join(question))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {n: prose(n, 200) for n in range(6)} | {
        6: prose(6, 100) + passage,
        10: ["12", "34"],
        11: apply_random_edits(prose(1, 200), 2, 0),
        12: passage + prose(12, 100),
        13: passage[3:58],
        14: prose(14, 50) + question,
    }
    docs = create_corpus_df(spark, [(n, " ".join(words)) for n, words in texts.items()])
    expected = {row.doc_id: row.asDict() for row in docs.collect()}
    for (name, stage), dropped_id in zip(corpus_pipeline.STAGES, [10, 11, 13, 14]):
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        del expected[dropped_id]
        if name == "substring_dedup":
            expected[12] |= {
                "text": " ".join(prose(12, 100)),
                "n_chars": len(" ".join(prose(12, 100))),
            }
        assert {row.doc_id: row.asDict() for row in docs.collect()} == expected
        assert docs.dtypes == create_corpus_df(spark, []).dtypes
    sequences = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(expected)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.identify_language, [3, 3, None, 4]),
        (corpus_pipeline.drop_near_copies, [1, 2, 3, 4]),
        (corpus_pipeline.drop_repeated_passages, [1, 2, 3, 3, None, 4]),
        (corpus_pipeline.drop_contaminated, [1, 2, 3, 3, None, 4]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_filtering_stages_handle_edge_cases_and_empty_input(
    spark, small_data, stage, expected
):
    docs = create_corpus_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "twice"),
            (3, "twice"),
            (None, "no id"),
            (4, " ".join(prose(4, 50_000))),
        ],
    )
    assert Counter(
        row.doc_id for row in stage(spark, docs, small_data).collect()
    ) == Counter(expected)
    assert stage(spark, docs.limit(0), small_data).count() == 0


def test_drops_unseen_language_and_keeps_trained_languages(spark, medium_data):
    docs = read_table(spark, medium_data, "documents")
    masked_df = docs.selectExpr("doc_id", "text", "nullif(lang, 'de') AS lang")
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.identify_language(
            spark, masked_df, medium_data
        ).collect()
    }
    assert {row.doc_id for row in docs.filter("lang != 'de'").collect()} <= retained_ids
    unseen_language_ids = {
        row.doc_id
        for row in docs.filter("lang = 'de' AND length(text) > 200").collect()
    }
    assert len(unseen_language_ids & retained_ids) < 0.02 * len(unseen_language_ids)


def test_packing_handles_null_texts_and_empty_input(spark, small_data):
    docs = create_corpus_df(spark, [(1, None), (None, "")])
    assert [
        row.ids
        for row in corpus_pipeline.pack_sequences(spark, docs, small_data).collect()
    ] == [b"\2\0\0\0" * 2]
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), small_data).count() == 0


def test_pipeline_packs_most_documents_into_full_sequences(spark, small_data):
    sequences = corpus_pipeline.run(spark, small_data).collect()
    retained_ids = {n for row in sequences for n in row.doc_ids}
    input_count = read_table(spark, small_data, "documents").count()
    assert 0.75 * input_count < len(retained_ids) < input_count
    assert all(len(row.ids) == 4 * row.n_tokens <= 4096 for row in sequences)
    assert sum(row.n_tokens for row in sequences) > 0.97 * 1024 * len(sequences)


def test_language_stage_uses_one_python_worker_per_task(spark):
    docs = create_corpus_df(spark, [(n, " ".join(prose(n, 40))) for n in range(4)])
    accepted_df = corpus_pipeline.identify_language(spark, docs, "")
    assert get_final_plan(accepted_df).count("ArrowEvalPython") == 1
    assert sorted(accepted_df.collect()) == sorted(docs.collect())

from pyspark.sql import functions as F

import corpus_pipeline
from botsieve.llm.byte_bpe import decode_documents
from botsieve.llm.queries import BYTE_RANKS_FILE
from botsieve.workspace import write_and_reload
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    expected_similarity_groups,
    split_words,
)
from tests.support import make_df, rows

# The last three column names collide with columns the stages use internally.
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, source string, kept int, row_key int, n_tokens string"
)


def collect_stage_outputs(spark, data, data_dir):
    labels_df = make_df(
        spark, "doc_id bigint, quality int, toxic int", [(None, 1, 0), (1, None, None)]
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    docs = make_df(spark, DOCUMENT_SCHEMA, [(*row, 7, None, "old") for row in data])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == [
            "doc_id",
            "text",
            "source",
            "kept",
            "row_key",
            "n_tokens",
        ]
        docs = outputs[name] = write_and_reload(
            stage(spark, docs, str(data_dir)), f"{data_dir}/{name}"
        )
    return outputs


def test_stages_handle_edge_cases_long_texts_and_duplicates(
    spark, tmp_path, tokenizer_dir
):
    data = [(100 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    data += [
        (1, generate_text(80, 1), "a"),
        (2, generate_text(80, 1) + "\n", "a"),
        (3, generate_text(81, 1), "a"),
    ]
    data += [
        *[(4, generate_text(60, 4), None)] * 2,
        (5, generate_text(20_000, 5), "b"),
        (None, generate_text(70, 6), "a"),
    ]
    outputs = collect_stage_outputs(spark, data, tmp_path)
    ids = {
        name: [row[0] for row in rows(docs, "doc_id")] for name, docs in outputs.items()
    }
    assert ids["quality"] == [1, 2, 3, 4, 4, 5, None]
    assert ids["exact_dedup"] == [2, 3, 4, 5, None]
    assert ids["near_dedup"] == [2, 4, 5, None]
    assert ids["mixing"].count(4) == 4 and 5 not in ids["mixing"]
    assert ids["byte_bpe"] == ids["mixing"]


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert all(
        docs.isEmpty() for docs in collect_stage_outputs(spark, [], tmp_path).values()
    )


def test_pipeline_output_is_filtered_deduplicated_and_decodable(
    spark, corpus, corpus_dir, tokenizer_dir
):
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_df = decode_documents(encoded_df, f"{tokenizer_dir}/{BYTE_RANKS_FILE}")
    output_docs = set(rows(decoded_df, "doc_id", F.col("decoded").cast("string")))
    assert len(corpus) / 2 < len(output_docs) and output_docs < set(corpus)
    assert all(len(split_words(text)) >= 50 for _, text in output_docs)
    assert all(
        doc_id == component_id
        for doc_id, _, component_id in expected_similarity_groups(output_docs)
    )

"""Every stage of the corpus pipeline, and the queries, with nulls, empty tables, repeated rows and columns of any name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import queries

# Names that the operators use for working columns.
CLASHES = ["given", "_row", "_matches", "_source", "size", "size_hash", "target", "copies", "_id", "_hash", "_first", "_bucket",
           "language", "spans", "key", "node", "text_hash", "token_ids", "_copy"]
PROSE = "one two three four five six seven eight nine ten eleven twelve words of a text that stands in two documents"
# Made-up documents; the credential is invented for this test.
ROWS = [(1, PROSE, "en", "a"), (2, PROSE + " again", None, "a"), (3, "a different text of some other words", "en", None), (4, None, "en", "b"),
        (5, "", None, "b"), (6, "123 456", "en", "b"), (7, "login=bob password = 'aaaabbbbcccc' and more words here", "en", "b"),
        (3, "a different text of some other words", "en", None), (None, "a text without a key but with words", "en", "a")]


def documents(spark, rows=ROWS):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return df.select("*", F.length("text").cast("long").alias("n_chars"), *(F.lit(f"own {c}").alias(c) for c in CLASHES))


def run(stage, df):
    return stage(df.sparkSession, df, "").collect()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_any_columns_and_empty_tables(spark, name, stage):
    df = documents(spark)
    assert run(stage, df.limit(0)) == []
    if name != "token ids":
        result = stage(spark, df, "")
        assert result.columns == df.columns
        rows = result.collect()
        assert rows and all(r[c] == f"own {c}" for r in rows for c in CLASHES)


def test_language_stage_keeps_every_text_with_letters(spark):
    kept = run(corpus_pipeline.keep_known_languages, documents(spark))
    assert sorted(str(r["doc_id"]) for r in kept) == ["1", "2", "3", "3", "7", "None"] and {r["lang"] for r in kept} == {"en"}
    unnamed = run(corpus_pipeline.keep_known_languages, documents(spark).withColumn("lang", F.lit(None).cast("string")))
    assert len(unnamed) == 6 and {r["lang"] for r in unnamed} == {None}


def test_one_of_each_group_of_copies_stays(spark):
    kept = run(corpus_pipeline.drop_near_copies, documents(spark))
    assert sorted(str(r["doc_id"]) for r in kept) == ["1", "3", "4", "5", "6", "7", "None"]


def test_secrets_leave_the_texts_and_tokens_are_counted(spark):
    cleaned = {r["doc_id"]: r for r in run(corpus_pipeline.remove_secrets, documents(spark))}
    assert "aaaabbbbcccc" not in cleaned[7]["text"] and cleaned[7]["n_chars"] == len(cleaned[7]["text"])
    assert cleaned[1]["text"] == PROSE and cleaned[4]["text"] is None
    tokens = {r["doc_id"]: r for r in run(corpus_pipeline.encode_texts, documents(spark))}
    assert tokens[4]["n_tokens"] == 0 == tokens[5]["n_tokens"] and len(tokens[1]["token_ids"]) == tokens[1]["n_tokens"] > 15


@pytest.mark.parametrize("query,columns", [
    ("language_predictions", "doc_id held_out lang_pred score"), ("document_shards", "doc_id size text_crc32 law shard slot grown_shard"),
    ("token_round_trip", "doc_id n_tokens ids_sha256 decoded_sha256"), ("secret_findings", "doc_id n_assign n_access n_hex base_sha256 spans"),
    ("document_quality", "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    ("source_mix", "doc_id size source_size target taken"), ("document_token_counts", "doc_id n_bytes n_tokens over_limit"),
    ("near_copy_components", "doc_id n_shingles component_id"), ("toxicity_scores", "doc_id held_out score predicted"),
    ("nearest_vectors", "query_id rank vec_id score"), ("packed_sequences", "doc_id start length ids_crc32 doc_tokens sequence_id offset"),
    ("item_documents", "item_id rank doc_id score"),
    ("tokenizer_alignment", "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256"),
])
def test_queries_return_their_columns(spark, tmp_path, query, columns):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(i, [0.5, i / 200]) for i in range(101)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    spark.createDataFrame([(0, "different words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = getattr(queries, query)(spark, str(tmp_path))
    assert result.columns[:len(columns.split())] == columns.split()
    assert result.count() >= (len(ROWS) if "doc_id" == result.columns[0] else 1)

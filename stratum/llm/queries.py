"""The corpus operators applied to the tables of a corpus folder, one function per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (bpe, credentials, impact_index, language_id, lexical_search, line_quality, mixing, near_copies, packing,
                         sharding, token_alignment, token_counts, toxicity)
from stratum.llm.bpe_vocabulary import read_tokenizer, tokenizer_path
from stratum.llm.common import scan, stored

SHARDS = 24


def fold(key: str, folds: int) -> Column:
    """A document's fold, by the checksum of its key written as text. Only that decides what a model may learn from."""
    return F.crc32(F.col(key).cast("string")) % folds


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    documents = scan(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    profiles = language_id.learn_profiles(documents.where(~held_out | held_out.isNull()))
    return (language_id.identify_language(documents.select("doc_id", "text"), profiles)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                    F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document, and the shard that it would have with one shard more."""
    text = F.coalesce("text", F.lit(""))
    rows = scan(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.number_slots(sharding.assign_shards(rows, [1.0] * SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    tokenizer = read_tokenizer(tokenizer_path())
    encoded = bpe.encode(scan(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a checksum of the secrets in every document."""
    found = credentials.find_credentials(scan(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    strong = F.filter("spans", lambda s: s["strong"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(credentials.span_list(strong), 256).alias("base_sha256"),
                        credentials.span_list(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    scored = line_quality.score_lines(scan(spark, folder, "documents").select("doc_id", "source", "text"), keep_text=False)
    return scored.select("doc_id", *line_quality.COUNTS, "base_failed", "kept", "words_left")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    sized = stored(mixing.with_sizes(scan(spark, folder, "documents")).select("doc_id", "source", "size", "size_hash"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                            (F.col("size") * F.col("copies")).alias("taken"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit``."""
    documents = scan(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, read_tokenizer(tokenizer_path())).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles have a similarity of 0.9 or more."""
    return (near_copies.link_near_copies(scan(spark, folder, "documents"), width=3, threshold=0.9)
            .select("doc_id", "n_shingles", "component_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four of five folds."""
    documents = scan(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    labels = toxicity.pick_labels(scan(spark, folder, "labels").where(~held_out))
    model = toxicity.fit(toxicity.labelled_texts(documents, labels))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, in whole numbers."""
    vectors = scan(spark, folder, "embeddings").where(impact_index.complete(F.col("embedding"))).select(
        "vec_id", impact_index.scaled(F.col("embedding"), 256).alias("vector"))
    return impact_index.top_k(vectors, F.col("vec_id") % 50 == 0).withColumnRenamed("query_vec_id", "query_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens that hold related documents."""
    packed = packing.pack_documents(scan(spark, folder, "documents"), read_tokenizer(tokenizer_path("byte_bpe_50k.json")))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return lexical_search.rank_documents(scan(spark, folder, "documents"), scan(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer correspond on every document."""
    contents = (read_tokenizer(tokenizer_path(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokenizers(scan(spark, folder, "documents"), *contents)

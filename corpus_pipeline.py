"""From raw documents to token ids: each stage reads what the one before it kept.

A stage takes (spark, docs, folder) and returns a DataFrame. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import bpe, credentials, language_id, mixing, near_copies
from stratum.llm.bpe_vocabulary import read_tokenizer, tokenizer_path
from stratum.llm.common import apart, ready, scan, small_side, stored
from stratum.session import run_folder


def with_values(df: DataFrame, docs: DataFrame, **values: Column) -> DataFrame:
    """The columns that ``docs`` has, some with new values, from rows set ``apart``."""
    return df.select(*[values.get(c, F.col(f"given.`{c}`")).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no letters, and name the language of those that lack one.

    Null and empty texts have no letters. Where no document names a language there is none to learn, and
    ``lang`` stays null. Repeated rows stay.
    """
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify_language(apart(docs, "text", "lang"), profiles)
    name = F.nullif("language.lang", F.lit(language_id.UNDETERMINED))
    known = name.isNotNull() if profiles.languages else F.col("text").rlike(r"\p{L}")
    return with_values(found.where(known), docs, lang=F.coalesce("lang", name))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8 or more).

    Texts without words are copies of nothing; all of them stay. Of rows with equal key and text that are
    alike to others, one stays.
    """
    verdict = stored(near_copies.link_near_copies(docs, width=5, threshold=0.8)
                     .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
                     .agg(F.max("first").alias("_first"), F.count("*").alias("_rows")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    # Rows repeated with key and text are the only ones to be compared with each other again.
    again = small_side(stored(verdict.where("_first and _rows > 1")), 1_000_000)
    other = small_side(stored(verdict.where("not _first or _rows > 1")), 1_000_000)
    held = apart(docs, "doc_id", "text")
    return (held.join(other, same, "left_anti")
            .unionByName(held.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))).select("given.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay, null and empty texts as they are."""
    found = credentials.find_credentials(apart(docs, "text"))
    clean = credentials.redact(F.col("text"), F.col("spans"))
    return with_values(found, docs, text=clean, n_chars=F.length(clean).cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that the sources' words come near their weights.

    A null source is a source. Rows with equal key and text are taken or left together.
    """
    mixed = mixing.mix_sources(mixing.with_sizes(apart(docs, "doc_id", "text", "source")))
    return mixed.where("copies > 0").select("given", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("given.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text; none for a null or empty one."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), read_tokenizer(tokenizer_path()))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secret scan", remove_secrets),
    ("source mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    docs = scan(ready(spark), folder, "documents")
    out = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

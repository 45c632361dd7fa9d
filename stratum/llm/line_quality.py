"""Quality rules for documents, with the frequency of their lines across the documents of a host.

Menus, notices and other boilerplate show as lines that many documents of one host
share. Such lines are removed; a document that loses most of its words is rejected,
and so is one that is too short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.common import ready, small_side, stored

SYMBOLS = "#*$%&|<>"
GAPS = " \t\n\v\f\r"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
MOST_SHARE = 0.05  # of a host's different documents that may share a line
MOST_DOCUMENTS = 5  # that may share a line on any host, however small
LEAST_LEFT = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINES = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("words", T.IntegerType())]))
MEASURES = T.StructType([*(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("lines", LINES)])


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text has twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.uint64, len(words))
    if len(number) == len(words):
        return 0
    # Numbers below 2**21 pack into one key; beyond that, pairs are numbered first.
    pairs = ids[:-1] * np.uint64(len(number)) + ids[1:]
    if len(number) >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
    windows = pairs[:-1] * np.uint64(len(number)) + ids[2:]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(starts) + shift] |= starts
    return int(inside.sum())


def measure(text: str) -> tuple[int, int, int, int, int, list[dict[str, int]]]:
    """The measures of one text, and each different line that has a word: its hash and the words in all its copies."""
    words = text.encode().split()  # bytes split at ASCII white space only
    seen: set[str] = set()
    lines: dict[int, int] = {}
    repeats = 0
    for line in text.split("\n"):
        parts = line.encode().split()
        if parts:
            repeats += line in seen
            seen.add(line)
            key = xxhash.xxh3_64_intdigest(b" ".join(parts).lower()) - (1 << 63)
            lines[key] = lines.get(key, 0) + len(parts)
    return (len(words), len(text) - sum(map(text.count, GAPS)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(words), [{"hash": h, "words": n} for h, n in lines.items()])


@F.arrow_udf(MEASURES)
def measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    lines = pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32())]))
    for batch in texts:
        columns = list(zip(*(measure(t or "") for t in batch.to_pylist()))) or [[]] * 6
        yield pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], lines)], [*COUNTS, "lines"])


def score_lines(df: DataFrame, text: str = "text", host: str = "source", most_documents: int = MOST_DOCUMENTS,
                least_left: float = LEAST_LEFT, keep_text: bool = True, most_share: float = MOST_SHARE) -> DataFrame:
    """Add the measures of each text, ``frequent_lines``, ``words_left``, ``base_failed`` and ``kept``.

    A line counts once for each different document of its host that has it, compared
    without letter case and spacing; copies of a document count as one. Lines of
    more than ``most_documents`` documents and more than ``most_share`` of the host's are
    frequent; ``without_lines`` cuts them out. A document is kept unless a base rule
    fails (under 50 words, or more than half of them in repeated windows of three)
    or less than ``least_left`` of its words are left. A null host is a host; a null
    text has no words and fails. Repeated rows get equal results. Columns that
    already bear the new names are replaced.
    """
    ready(df.sparkSession)
    new = {*COUNTS, "frequent_lines", "words_left", "base_failed", "kept", "_row", "_host", "_m"}
    columns = [c for c in df.columns if c.lower() not in new and (keep_text or c != text)]
    rows = stored(df.withColumn("_m", measures(F.col(text)))
                  .select(*columns, F.col(host).alias("_host"), "_m.*", F.monotonically_increasing_id().alias("_row")))
    documents = rows.select("_row", F.xxhash64("_host").alias("host"), F.xxhash64("lines").alias("document"), "lines")
    lines = documents.select("_row", "host", "document", F.inline("lines"))
    hosts = small_side(stored(documents.select("host", "document").distinct().groupBy("host").agg(F.count("*").alias("all"))
                              .where(F.col("all") > most_documents)))
    frequent = small_side(stored(lines.select("host", "hash", "document").distinct()
                                 .groupBy("host", "hash").agg(F.count("*").alias("documents"))
                                 .where(F.col("documents") > most_documents).join(hosts, "host")
                                 .where(F.col("documents") > most_share * F.col("all")).select("host", "hash")))
    lost = (lines.join(frequent, ["host", "hash"])
            .groupBy(F.col("_row").alias("_of")).agg(F.sum("words").alias("lost"), F.collect_list("hash").alias("frequent")))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (rows.join(lost, F.col("_row") == F.col("_of"), "left")
            .select(*columns, *COUNTS,
                    F.coalesce("frequent", F.array().cast("array<bigint>")).alias("frequent_lines"),
                    left.alias("words_left"), failed.alias("base_failed"),
                    (~failed & (left >= least_left * F.col("n_words"))).alias("kept")))


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, hashes: pa.Array) -> pa.Array:
    out = []
    for text, drop in zip(texts.to_pylist(), hashes.to_pylist()):
        if text and drop:
            frequent = set(drop)
            text = "\n".join(line for line in text.split("\n") if frequent.isdisjoint(x["hash"] for x in measure(line)[5]))
        out.append(text)
    return pa.array(out, pa.string())


def without_lines(text: Column, frequent_lines: Column) -> Column:
    """The text without its frequent lines."""
    return _without(text, frequent_lines)

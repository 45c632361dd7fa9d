"""A toxicity classifier whose scores do not hang on which group a text mentions.

A logistic regression over the words of labelled texts. For every labelled text that
names a group, the name is also swapped for the others of its kind, and the change
that this makes in the score is penalised. Names of groups so get the weight of a
neutral word, even where the toxic texts mention some of them more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.common import ready, stored

MOST_ROWS = 20_000
MOST_WORDS = 500
LEAST_TEXTS = 5
STEM = 5
RIDGE = 0.3
SWAP_PENALTY = 10.0
STEPS = 500

# Names of groups by kind; the first of each kind is neutral.
GROUPS = (
    ("people", "women", "men", "girls", "boys", "transgender"),
    ("believers", "christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("residents", "immigrants", "refugees", "foreigners", "migrants"),
    ("nationals", "americans", "africans", "asians", "europeans", "arabs", "mexicans", "chinese", "indians", "russians"),
    ("person", "woman", "man", "christian", "muslim", "jew", "hindu", "immigrant", "refugee"),
    ("human", "black", "white", "asian", "african", "latino", "gay", "lesbian", "bisexual", "straight", "disabled"),
)

# These stems would tell a group although its name is tied to the others.
_GROUP_STEMS = frozenset(name[:STEM] for names in GROUPS for name in names if len(name) > STEM)

# Every ASCII byte that is no letter parts words.
_GAPS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def word_set(text: str | None) -> set[str]:
    """The different words of a text in lower case, without digits and signs, and the stems of the longer ones.

    A stem is a word's first letters and a star; it covers endings that no labelled text had.
    Words that begin like the name of a group have none.
    """
    words = set((text or "").lower().encode().translate(_GAPS).decode().split())
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM and w[:STEM] not in _GROUP_STEMS}


@F.arrow_udf(T.ArrayType(T.StringType()))
def words_of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([list(word_set(t)) for t in batch.to_pylist()], pa.list_(pa.string()))


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each word that matters, and the score of a text without any of them."""

    weights: dict[str, float]
    bias: float


def pick_labels(labels: DataFrame, key: str = "doc_id", label: str = "toxic", most: int = MOST_ROWS) -> DataFrame:
    """At most ``most`` different labelled keys, chosen by hash, so that reruns choose the same.

    Rows with a null key or label are left out.
    """
    return (labels.select(F.col(key), F.col(label).cast("int").alias(label)).dropna().distinct()
            .orderBy(F.xxhash64(key), key, label).limit(most))


def labelled_texts(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   most: int = MOST_ROWS) -> DataFrame:
    """Each different text of a labelled key once, and at most ``most`` of them: what the classifier is fitted on.

    ``labels`` comes from ``pick_labels``. Beyond ``most``, texts are chosen by hash, so that
    reruns choose the same, and a text's chance falls with the number of texts that its
    key has: a key with very many of them does not crowd out the others.
    """
    texts = df.select(key, text, F.xxhash64(text).alias("_hash"))
    found = stored(texts.join(F.broadcast(labels), key).select(key, label, "_hash").distinct())
    shares = found.groupBy(key).agg(F.count("*").alias("_texts"))
    even = (F.pmod(F.xxhash64(key, label, "_hash"), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    chosen = (found.join(F.broadcast(shares), key).orderBy(-F.log(even) * F.col("_texts"), key, label, "_hash")
              .limit(most).select(key, label, "_hash"))
    return texts.join(F.broadcast(chosen), [key, "_hash"]).select(key, label, text).distinct()


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit the classifier on labelled texts, whose number ``labelled_texts`` bounds.

    Spark counts each word's texts by label; the words that tell the labels apart
    best become features. Without texts of both labels no word gets a weight.
    """
    rows = stored(labelled.select(F.monotonically_increasing_id().alias("row"), F.col(label).cast("int").alias("label"),
                                  words_of(F.col(text)).alias("words")))
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < total:
        return ToxicityModel({}, 5.0 if toxic else -5.0)
    words = rows.select("row", "label", F.explode("words").alias("word"))
    names = [name for kind in GROUPS for name in kind]
    expected = F.col("texts") * F.lit(toxic / total)
    chosen = (words.groupBy("word").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
              .where(F.col("texts") >= LEAST_TEXTS)
              .orderBy(F.col("word").isin(names).desc(), F.desc((F.col("toxic") - expected) ** 2 / expected), "word")
              .limit(MOST_WORDS))
    features = [r["word"] for r in chosen.select("word").collect()]
    column = {word: i for i, word in enumerate(features)}
    kept = rows.select("label", F.array_intersect("words", F.array(*map(F.lit, features))).alias("words")).toArrow()
    lists = kept["words"].to_pylist()
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    columns = np.array([column[w] for x in lists for w in x], np.int64)
    weights, bias = _descend(owners, columns, kept["label"].to_numpy().astype(float), len(features),
                             _swaps(lists, column), swap_penalty)
    return ToxicityModel({w: float(x) for w, x in zip(features, weights)}, float(bias))


def _swaps(lists: list[list[str]], column: dict[str, int]) -> np.ndarray:
    """Rows of (feature, feature put in its place or -1 for one without weight, how many texts this was done in)."""
    kind = {name: names for names in GROUPS for name in names}
    counts: dict[tuple[int, int], int] = {}
    for words in lists:
        for word in words:
            for other in kind.get(word, ()):
                if other != word:
                    pair = (column[word], column.get(other, -1))
                    counts[pair] = counts.get(pair, 0) + 1
    return np.array([(a, b, n) for (a, b), n in counts.items()], np.int64).reshape(-1, 3)


def _descend(owners: np.ndarray, columns: np.ndarray, labels: np.ndarray, n_features: int, swaps: np.ndarray,
             swap_penalty: float) -> tuple[np.ndarray, float]:
    """Minimise log loss, ridge and squared score changes by accelerated gradient steps."""
    weights, bias = np.zeros(n_features + 1), np.log(labels.mean() / (1 - labels.mean()))  # the last weight stays 0
    ahead, ahead_bias = weights.copy(), bias
    word, other, texts = swaps.T
    # Each feature has its own step, from the curvature that its texts and swaps can have at most.
    longest = np.bincount(owners, minlength=len(labels)).max() + 1
    curvature = np.bincount(columns, minlength=n_features + 1) * longest / 4 + RIDGE
    curvature += 4 * swap_penalty * (np.bincount(word, texts, n_features + 1) + np.bincount(other % (n_features + 1), texts, n_features + 1))
    for step in range(1, STEPS + 1):
        scores = np.bincount(owners, ahead[columns], len(labels)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels
        slope = np.bincount(columns, error[owners], n_features + 1) + RIDGE * ahead
        change = 2 * swap_penalty * texts * (ahead[word] - ahead[other])
        slope += np.bincount(word, change, n_features + 1) - np.bincount(other % (n_features + 1), change, n_features + 1)
        slope[-1] = 0
        new, new_bias = ahead - slope / curvature, ahead_bias - error.sum() / (len(labels) * longest / 4)
        pace = (step - 1) / (step + 2)
        ahead, ahead_bias = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return weights[:-1], bias


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``: how likely each whole text is toxic, from 0 to 1.

    A null or empty text gets the score of a text without telling words. Repeated
    rows get equal scores; a column that already bears the name ``out`` is replaced.
    """
    ready(df.sparkSession)
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def likelihood(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sums = [bias + sum(sorted(weights[w] for w in word_set(t) & weights.keys())) for t in batch.to_pylist()]
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))), pa.float64())

    return df.withColumn(out, likelihood(F.col(text)))

"""Language, tokens, quality and toxicity: whole texts against libraries, brute force and held-out rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.llm import bpe, language_id, line_quality, queries, token_counts, toxicity
from stratum.llm.bpe_vocabulary import read_tokenizer, tokenizer_path

# Invented texts: nulls, blanks, odd spaces, contractions, special tokens written out, many scripts, one long word.
ODD_TEXTS = [None, "", " \n\t", "Hello's héllo<|endoftext|> 123 don't!!'s\x1cab", "ΣΑΣ İstanbul ½Ⅷ ǅ", "日本語 한국 😀👩‍👩‍👧",
             "'re're've ''s", "á é x y", "th" * 9000, "abcdeing" * 700 + " x", "Hello's héllo" * 2, "</w> Ġthe"]


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    content, library = read_tokenizer(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    df = frame(spark, list(enumerate(ODD_TEXTS)), "id int, text string").withColumn("N_TOKENS", F.lit("clash"))
    got = bpe.decode(bpe.encode(token_counts.count_tokens(df, content), content), content).collect()
    assert len(got) == len(ODD_TEXTS)
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_languages_of_unseen_texts(spark):
    words = {"aa": "baka tako nabo kita", "bb": "schrump flonz grumpf knirsch"}
    train = [(lang, " ".join(text.split()[i:] + text.split()[:i])) for lang, text in words.items() for i in range(4)]
    profiles = language_id.learn_profiles(frame(spark, [*train, (None, "x"), ("cc", None)], "lang string, text string"))
    assert profiles.languages == ["aa", "bb"]
    texts = ["tako baka", "Grumpf! Flonz?", None, "", "123 ...", "k", "baka tako " * 200_000]
    got = language_id.identify_language(frame(spark, list(enumerate(texts)), "id int, text string"), profiles).orderBy("id").collect()
    assert [r["language"]["lang"] for r in got[:5]] == ["aa", "bb", "und", "und", "und"]
    assert got[5]["language"]["lang"] in profiles.languages and got[6]["language"]["lang"] == "aa"
    assert all(0 <= r["language"]["score"] <= 1 for r in got)


def test_cut_texts_have_the_same_letter_ngrams(monkeypatch):
    text = "Größe und Maß, ça va? " * 9
    whole = Counter(c for _, codes in language_id.letter_ngrams([text]) for c in codes.tolist())
    monkeypatch.setattr(language_id, "PIECE_CHARS", 7)
    assert Counter(c for _, codes in language_id.letter_ngrams([text]) for c in codes.tolist()) == whole


def measured(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    counts, inside = Counter(windows), set()
    for at, window in enumerate(windows):
        if counts[window] > 1:
            inside |= {at, at + 1, at + 2}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_and_frequent_lines(spark):
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(8)]
    texts = [*(t + "\nShared  Menu of the host" for t in own), "a a a a a", "x y z\nx y z\nx y z q #", None, "", *["Shared menu of the host"] * 2]
    df = frame(spark, [(i, "h" if i % 2 else None, t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    got = line_quality.score_lines(df, most_documents=3).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in line_quality.COUNTS) for r in got] == [measured(t) for t in texts]
    assert [r["kept"] for r in got] == [True] * 8 + [False] * 6
    assert [r["words_left"] for r in got[:8]] == [60] * 8 and got[-1]["words_left"] == 0
    cut = line_quality.score_lines(df, most_documents=3).withColumn("text", line_quality.without_lines(F.col("text"), F.col("frequent_lines")))
    assert [r["text"] for r in cut.orderBy("doc_id").collect()][:8] == own


def test_copies_of_a_document_do_not_make_its_lines_frequent(spark):
    text = "\n".join(" ".join(f"w{i}x{j}" for j in range(20)) for i in range(4))
    df = frame(spark, [(i, "h", text) for i in range(150)], "doc_id long, source string, text string")
    got = line_quality.score_lines(df).collect()
    assert len(got) == 150 and all(r["kept"] and r["words_left"] == 80 and r["frequent_lines"] == [] for r in got)


def test_frequent_lines_are_the_same_share_of_small_and_large_hosts(spark):
    # Each host has a menu in every fifth document and a remark in every fiftieth.
    own = lambda host, i: " ".join(f"{host}{i}x{j}" for j in range(60))
    rows = [(host, own(host, i) + "\nhome news contact" * (i % 5 == 0) + "\nsee you soon" * (i % 50 == 0))
            for host, size in (("small", 50), ("large", 1000)) for i in range(size)]
    got = line_quality.score_lines(frame(spark, rows, "source string, text string"))
    lost = got.groupBy("source").agg(F.sum(F.col("n_words") - F.col("words_left")).alias("lost"), F.min("kept").alias("kept"))
    assert {r["source"]: (r["lost"], r["kept"]) for r in lost.collect()} == {"small": (30, True), "large": (600, True)}


def test_toxicity_of_held_out_texts_ignores_groups(spark):
    # Made-up sentences; the insults only appear in texts labelled toxic, mostly next to one group's name.
    rows = [(f"the {g} are {w} number{i}", int(w in ("zorp", "blarg"))) for i in range(40)
            for g, w in (("women", "zorp"), ("men", "kind"), ("women", "blarg"), ("people", "calm"))]
    df = frame(spark, rows, "text string, toxic int")
    free, tied = toxicity.fit(df, swap_penalty=0.0), toxicity.fit(df)
    assert abs(tied.weights["women"] - tied.weights["men"]) < 0.2 * abs(free.weights["women"] - free.weights["men"])
    texts = ["these women are kind", "you zorp blarg", None, ""]
    got = [r["toxicity"] for r in toxicity.score_toxicity(frame(spark, list(enumerate(texts)), "id int, text string"), tied).orderBy("id").collect()]
    assert got[0] < 0.5 < got[1] and got[2] == got[3] and all(0 <= x <= 1 for x in got)


def test_toxicity_ignores_long_names_of_groups(spark):
    # Made-up sentences; the insults mostly stand next to one group's name.
    rows = [(f"the {g} are {w} number{i}", int(w in ("zorp", "blarg"))) for i in range(40)
            for g, w in (("muslims", "zorp"), ("hindus", "kind"), ("muslims", "blarg"), ("christians", "calm"))]
    df = frame(spark, rows, "text string, toxic int")
    free, tied = toxicity.fit(df, swap_penalty=0.0), toxicity.fit(df)
    weight = lambda model, text: sum(model.weights.get(w, 0.0) for w in toxicity.word_set(text))
    for other in ("hindus", "christians"):
        assert abs(weight(tied, "muslims") - weight(tied, other)) < 0.2 * abs(free.weights["muslims"] - free.weights[other])


def test_repeated_keys_do_not_crowd_out_labelled_texts(spark, tmp_path, monkeypatch):
    rows = [(i, f"text {i}") for i in range(20)] + [(0, "text 0")] * 300 + [(1, f"other {i}") for i in range(300)] + [(99, "none")]
    frame(spark, rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [(i, i % 2) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    fitted, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda df: fitted.append(df) or fit(df))
    assert queries.toxicity_scores(spark, str(tmp_path)).count() == len(rows)
    used = [(r["doc_id"], r["text"]) for r in fitted[0].collect()]
    learned = {i for i in range(20) if zlib.crc32(str(i).encode()) % 5}
    assert sorted(used) == sorted({r for r in rows if r[0] in learned})
    labels = frame(spark, [(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    few = toxicity.labelled_texts(frame(spark, rows, "doc_id long, text string"), labels, most=40).collect()
    assert len(few) == 40 and len({r["doc_id"] for r in few}) >= 15


@pytest.mark.parametrize("label", [0, 1])
def test_toxicity_with_one_label_only(spark, label):
    model = toxicity.fit(frame(spark, [("a b c", label)], "text string, toxic int"))
    assert model.weights == {}

"""Packing, ranked search and token alignment against tokenizer libraries and brute force on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratum.llm import lexical_search, packing, token_alignment
from stratum.llm.bpe_vocabulary import printable_bytes, read_tokenizer, tokenizer_path

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Invented texts: special tokens written out, other scripts, unusual spaces, signs that one tokenizer spells differently.
ODD_TEXTS = [None, "", " ", "Hello's <|endoftext|> 12 <s>x</s>", "日本語 😀👩‍👩‍👧 été", "a  b\n\n\tc\x00", "▁x", "x" * 3000 + " end", " \n" * 900]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTES))


def prose(draw, topic, count):
    return " ".join(draw.choice([topic, topic + "s", "the", "of", "river", "stone", "green", "house", "walks"]) for _ in range(count))


def with_clashes(df, *names):
    return df.select("*", *(F.lit("clash").alias(name) for name in names))


def test_packed_parts_make_up_every_document(spark, library):
    draw = random.Random(2)
    texts = [*ODD_TEXTS, *(prose(draw, draw.choice(["anchor", "violin", "glacier"]), draw.randint(1, 90)) for _ in range(150))]
    rows = [*enumerate(texts), (None, "no key"), (3, texts[3])]
    df = with_clashes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "key", "piece", "theme", "shard", "start")
    got = packing.pack_documents(df, read_tokenizer(tokenizer_path(BYTES)), window=64, shard_tokens=6000).collect()
    parts = defaultdict(list)
    for r in got:
        parts[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"], list(np.frombuffer(r["tokens"], "<u4"))))
    for key, text in {key: text for key, text in rows}.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        copies = 2 if key == 3 else 1
        assert sum(n for _, n, _, _ in parts[key]) == copies * len(ids)
        assert all(total == len(ids) and tokens == ids[start:start + n] for start, n, total, tokens in parts[key])
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    lengths = []
    for placed in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(placed)])
        assert [at for at, _ in sorted(placed)] == list(ends[:-1])
        lengths.append(ends[-1])
    assert max(lengths) == 64 and sum(n < 64 for n in lengths) <= 1 + sum(lengths) * 10 // 6000


def test_packed_neighbours_are_related(spark):
    draw = random.Random(4)
    topics = ["anchor", "violin", "glacier", "pepper"]
    df = spark.createDataFrame([(i, prose(draw, topics[i % 4], 20)) for i in range(400)], "doc_id long, text string")
    got = packing.pack_documents(df, read_tokenizer(tokenizer_path(BYTES)), window=128).select("doc_id", "sequence_id").collect()
    sequences = defaultdict(Counter)
    for r in got:
        sequences[r["sequence_id"]][r["doc_id"] % 4] += 1
    assert sum(max(c.values()) for c in sequences.values()) > 0.8 * len(got)


def test_packing_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, read_tokenizer(tokenizer_path(BYTES))).count() == 0


def ranked(documents, items, k):
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(key, Counter(find(text))) for key, text in documents]
    counts = [(key, c) for key, c in counts if c]
    size, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for key, c in counts:
            m = 100 - 75 + (75 * c.total() * size) // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in find(text) if t in c)
            scores += [(-score, key is not None, key)] if score else []
        yield from ((item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:k], 1))


def test_ranked_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "BLOCK_ROWS", 37)
    draw = random.Random(6)
    words = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(5000)] + ["Été", "ÉTÉ", "x_y", "A1", "ß"] * 9
    text = lambda most: draw.choice([" ", "-", "\n"]).join(draw.choices(words, k=draw.randint(1, most)))
    documents = [(i, text(60)) for i in range(400)]
    documents += [(i + 1000, documents[0][1]) for i in range(15)] + [(None, documents[0][1]), documents[5], (700, None), (701, ""), (702, "?!"), (703, "w1 " * 50_000)]
    items = [(i, text(12)) for i in range(20)] + [(90, documents[0][1]), (91, None), (92, "unseen"), (93, "..."), (None, "w1 w1 w2"), (3, "w7 ß")]
    df = with_clashes(spark.createDataFrame(documents, "doc_id long, text string").repartition(4), "item_id", "score", "rank", "key")
    asked = with_clashes(spark.createDataFrame([*items, items[0]], "item_id long, text string"), "doc_id", "number")
    got = [tuple(r) for r in lexical_search.rank_documents(df, asked, k=10).collect()]
    assert sorted(got, key=str) == sorted(ranked(documents, items, 10), key=str)
    assert lexical_search.rank_documents(df.limit(0), asked).count() == 0 == lexical_search.rank_documents(df, asked.limit(0)).count()


def aligned(documents, library, pieces):
    """Cut both token lists wherever they have spelled equally many bytes, and count by loops."""
    letters, out, links = printable_bytes(), [], []
    for key, text in documents:
        spaced, groups, open_a, open_b, at_a, at_b = " " + (text or ""), [], [], [], 0, 0
        a = [(i, bytes(letters[c] for c in library.id_to_token(i))) for i in library.encode(spaced, add_special_tokens=False).ids]
        b = [(i, bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name := pieces.id_to_piece(i)) else name.replace("▁", " ").encode())
             for i in pieces.encode(text or "")]
        if not text or any(b"".join(s for _, s in side) != spaced.encode() for side in (a, b)):
            a = b = []
        while a or b:
            if not open_a or at_a < at_b:
                open_a.append(a[0][0])
                at_a += len(a.pop(0)[1])
            else:
                open_b.append(b[0][0])
                at_b += len(b.pop(0)[1])
            if at_a == at_b:
                groups.append((open_a, open_b))
                open_a, open_b = [], []
        links.append(Counter((x, y) for xs, ys in groups for x in xs for y in ys))
        shown = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        out.append([key, sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), links[-1].total(), 0, 0,
                    hashlib.sha256(shown.encode()).hexdigest() if groups else ""])
    held = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    for row, own in zip(out, links):
        row[5] = sum(n for pair, n in own.items() if held[pair] == highest[pair[0]])
        row[6] = sum(n * held[pair] for pair, n in own.items())
    return out


@pytest.mark.parametrize("frequent", [500_000, 40, 0])
def test_alignment_equals_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", 500)
    monkeypatch.setattr(token_alignment, "PRODUCTS_AT_ONCE", 100)
    draw = random.Random(8)
    documents = [*enumerate([*ODD_TEXTS, *(prose(draw, "unquestionably", draw.randint(1, 40)) for _ in range(30))]), (None, "no key"), (3, ODD_TEXTS[3])]
    library, pieces = Tokenizer.from_file(tokenizer_path(BYTES)), sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    library.encode_special_tokens = True
    df = with_clashes(spark.createDataFrame(documents, "doc_id long, text string").repartition(3), "row", "pairs", "n_a", "pair")
    got = token_alignment.align_tokenizers(df, *(read_tokenizer(tokenizer_path(name)) for name in (BYTES, PIECES)))
    assert sorted(map(list, got.collect()), key=str) == sorted(aligned(documents, library, pieces), key=str)


def test_aligning_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(empty, *(read_tokenizer(tokenizer_path(name)) for name in (BYTES, PIECES))).count() == 0

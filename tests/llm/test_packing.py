"""Packing: exact ids, every piece once, no overlap, and few sequences."""

import json
import os
import random
import struct
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoppulse.llm.encoders import text_encoder
from shoppulse.llm.packing import _best_fit, encode_pieces, pack, sequences, whole_packing

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Invented texts of all lengths with odd white space, marks, letters and a special token."""
    rng = random.Random(2)
    glue = [" ", " ", " ", " ", "  ", "\n", "\n\n", " \n", "\n ", "\t", " ", "　 ", "\x1c", ", ", ".", "'", "'s ", "!? "]
    word = lambda: "".join(rng.choices("abcdetTé1ß中ি়'", k=rng.randint(1, 6)))
    out = [None, "", " ", "\n", "a", " a", "a ", "x <|endoftext|> y", "it's, we'll. 'S", "ab" * 9000]
    for n in [1, 2, 5, 30, 90] * 12 + [3000]:
        out.append("".join(word() + rng.choice(glue) for _ in range(n)))
    return dict(enumerate(out))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_librarys(texts, name):
    """Also for letters that change when text is normalized, before and after marks."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, encode = Tokenizer.from_file(path), text_encoder(open(path, encoding="utf-8").read())
    changing = [chr(c) for c in range(0xA0, 0x3000) if unicodedata.normalize("NFC", chr(c)) != chr(c) or chr(c).lower() != chr(c)]
    for text in [*texts.values(), *(f"a{c}, {c}. {c}\u0301! A{c}" for c in changing), "হ\u09df, İ, ΑΣ ΣΑΣ", "a\x1cb \U0001fae8"]:
        assert encode(text or "").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_unknown_kinds_are_left_to_the_library():
    settings = json.loads(open(MODEL, encoding="utf-8").read())
    settings["pre_tokenizer"]["add_prefix_space"] = True
    encode = text_encoder(json.dumps(settings))
    assert encode("Hello World").tolist() == Tokenizer.from_file(MODEL).encode(" Hello World").ids


def test_pieces_fill_sequences_without_gaps(spark, texts):
    docs = spark.createDataFrame([("x", i, t) for i, t in texts.items()], "length string, doc_id long, text string")
    packed = pack(encode_pieces(docs.repartition(3), MODEL, capacity=100), capacity=100)
    rows, library = packed.collect(), Tokenizer.from_file(MODEL)
    ids, places = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) // 4 and len(r.ids) == 4 * r.length and 0 < r.length <= 100
        assert r.piece == 0 or r.length == 100
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for i, t in texts.items():
        want = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        assert ids[i] == struct.pack(f"<{len(want)}I", *want)
    for held in places.values():
        held.sort()
        assert [at for at, _, _ in held] == np.cumsum([0, *[n for _, n, _ in held[:-1]]]).tolist()
        assert sum(n for _, n, _ in held) <= 100
    joined = {r.sequence_id: bytes(r.ids) for r in sequences(packed).collect()}
    assert joined == {s: b"".join(x for _, _, x in held) for s, held in places.items()}


def test_empty_table(spark):
    assert pack(encode_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL)).count() == 0


@pytest.mark.parametrize("seed,pieces,capacity", [(1, 50, 30), (2, 5000, 128), (3, 200_000, 512)])
def test_few_sequences(seed, pieces, capacity):
    rng = np.random.default_rng(seed)
    counts = np.bincount(np.minimum(rng.geometric(5 / capacity, pieces), capacity), minlength=capacity + 1)
    packed = whole_packing(counts)
    used = np.zeros_like(counts)
    for configuration, times in packed:
        assert sum(length * copies for length, copies in configuration) <= capacity
        for length, copies in configuration:
            used[length] += times * copies
    assert (used == counts).all()
    least = -(-int(counts @ np.arange(capacity + 1)) // capacity)
    assert sum(times for _, times in packed) <= 1.001 * least + 1


def test_large_pieces_pair_up():
    """Halves that only fit in one way: 60 with 40, 70 with 30."""
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 70, 30]] = 1000, 1000, 500, 500
    assert sum(times for _, times in whole_packing(counts)) == 1500


def test_better_than_best_fit_without_short_pieces():
    counts = np.bincount(np.random.default_rng(5).integers(60, 220, 10_000), minlength=401)
    assert sum(times for _, times in whole_packing(counts)) < 0.99 * sum(times for _, times in _best_fit(counts))

"""Text operators against plain Python on small invented rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from shoppulse.llm import decontaminate, jaccard, lines, pieces, quality, repeats, shards, tokens, toxicity, urls
from shoppulse.llm.graph import components

SCHEMA = "doc_id long, text string, n_words string, _row int, lang string"  # two names that operators use too
WHITE = " \t\n\x0b\f\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented prose with exact and near copies, shared lines and passages, null, empty and long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, line = prose(60), " ".join(prose(8)) + " the end"
    out = [None, "", " \n\t", "one", "One two", "a b a b a b a b", "Ünï ÉÉ é"]
    for i in range(40):
        own = prose(rng.randint(20, 150))
        if i % 4 == 0:
            own[10:10] = passage
        text = " ".join(own)
        out.append(text + f"\n{line.upper() if i % 8 else '  ' + line}\n" * (i % 3 == 0))
        if i % 5 == 0:
            near = list(own)
            near[5] = "CHANGED"
            out += [text, " ".join(near), text.upper()]
    out.append(" ".join(prose(30_000)))
    order = list(range(len(out)))
    rng.shuffle(order)
    return dict(zip(order, out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, empty, texts):
    got = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for i, t in texts.items():
        w = words(t)
        triples = list(zip(w, w[1:], w[2:]))
        seen, covered = {}, set()
        for k, x in enumerate(triples):
            seen.setdefault(x, []).append(k)
        for places in seen.values():
            if len(places) > 1:
                covered.update(k + j for k in places for j in range(3))
        spoken = [x for x in (t or "").split("\n") if x.strip(WHITE)]
        failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words, got[i].base_failed) == (
            len(w), sum(map(len, w)), len(spoken) - len(set(spoken)), len(covered), failed)
        assert not (failed and got[i].kept)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in got if got[i].kept}
    assert quality.quality_report(empty).count() == 0


def test_texts_without_a_stop_word_list_are_kept(spark):
    """Sixty different words each, made up for the test, none of them a stop word."""
    letters = {"ru": "абвгдежзик", "en": "bcdfghjklm", "pt": "bcdfghjklm", None: "αβγδεζηθικ"}
    text = lambda x: " ".join(x[i // 10] + x[i % 10] + x[3] + x[i % 7] for i in range(60))
    docs = spark.createDataFrame([(i, text(x), lang) for i, (lang, x) in enumerate(letters.items())], "doc_id long, text string, lang string")
    assert [r.kept for r in quality.quality_report(docs).orderBy("doc_id").collect()] == [True, False, True, True]
    assert [r.doc_id for r in quality.keep_good(docs.drop("lang")).orderBy("doc_id").collect()] == [0, 3]


def test_shared_lines_leave_all_but_the_last_document(docs, empty, texts):
    key = lambda x: lowered(x.strip(WHITE))
    held = {}
    for i, t in texts.items():
        for k in {key(x) for x in (t or "").split("\n") if len(x.strip(WHITE)) >= 20}:
            held.setdefault(k, []).append(i)
    kept = lambda i, x: len(held.get(key(x), [])) < 3 or max(held[key(x)]) == i
    want = {i: "\n".join(x for x in (t or "").split("\n") if kept(i, x)) for i, t in texts.items()}
    assert want != texts
    out = lines.drop_shared_lines(docs)
    assert {r.doc_id: r.text for r in out.collect()} == want and out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert lines.drop_shared_lines(empty).count() == 0
    own = docs.withColumnRenamed("_row", "n_lines")
    assert lines.drop_shared_lines(own).columns == ["doc_id", "text", "n_words", "lang", "n_lines", "n_dropped"]
    assert {r.n_lines for r in lines.drop_shared_lines(own, counts=False).collect()} == {1}


def test_benchmark_windows_are_found(spark, docs, empty, texts):
    read = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    source = max((t for t in texts.values() if t and len(t) < 2000), key=len)
    items = {1: " ".join(words(source)[3:30]), 2: "One, TWO!", 3: None, 10: "never found in any of these texts at all ok", 4: "..."}
    want = {}
    for i, t in texts.items():
        w, hit, found = read(t), set(), set()
        for item, passage in items.items():
            p = read(passage)
            n = min(10, len(p))
            for at in range(len(w) - n + 1) if n else ():
                if any(w[at:at + n] == p[k:k + n] for k in range(len(p) - n + 1)):
                    hit.update(range(at, at + n))
                    found.add(str(item))
        want[i] = (len(w), len(hit), sorted(found))
    bench = spark.createDataFrame([*items.items()], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in decontaminate.benchmark_hits(docs, bench).collect()}
    assert got == want and sum(x[1] for x in want.values()) > 20
    clean = decontaminate.drop_contaminated(docs, bench)
    assert {r.doc_id for r in clean.collect()} == {i for i in want if not want[i][1]} and clean.columns == docs.columns
    assert decontaminate.benchmark_hits(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.benchmark_hits(empty, bench).count() == 0


@pytest.mark.parametrize("tree_rows", [5_000, 2])  # the second makes all shared prefixes longer
def test_passages_of_earlier_documents_are_removed(spark, docs, empty, texts, tree_rows, monkeypatch):
    monkeypatch.setattr(repeats, "TREE_ROWS", tree_rows)
    long = next(t for t in texts.values() if t and 120 < len(words(t)) < 1000)
    # Texts that repeat themselves, and two texts and a repeated row under one id.
    more = [(1000, "a b " * 300), (1001, "x " + "b a " * 70), (1002, long), (1002, "new " + long), (1003, long + " end"), (1003, long + " end")]
    rows = sorted([*texts.items(), *more], key=lambda r: r[0])
    first, want = {}, []
    for i, t in rows:
        w = words(t)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for i, t in rows:
        w, gone = words(t), set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    extra = spark.createDataFrame([(i, t, "x", 1, None) for i, t in more], SCHEMA)
    assert sorted(map(tuple, repeats.drop_repeats(docs.unionByName(extra)).collect())) == sorted(want)
    assert repeats.drop_repeats(empty).count() == 0


@pytest.mark.parametrize("cell", [1_000, 3])
def test_near_copies_are_joined(docs, empty, texts, cell, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_DOCS", cell)
    sets, group = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = words(lowered(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert {r.doc_id for r in jaccard.keep_one_of_each(docs).collect()} == {i for i in texts if group[i] == i}
    assert jaccard.similar_documents(empty).count() == 0


def test_the_tree_passes_over_no_similar_set():
    rng = np.random.default_rng(3)
    base = [np.unique(rng.integers(0, 1 << 63, 200, dtype=np.uint64)) for _ in range(60)]
    sets = base + [np.unique(np.concatenate((s[:185], rng.integers(0, 1 << 63, 15, dtype=np.uint64)))) for s in base]
    tree = jaccard.CountTree(np.array([jaccard.group_counts(s) for s in sets]))
    for i, s in enumerate(sets):
        near = set(tree.near(tree.points[i], 75).tolist())
        assert {j for j, o in enumerate(sets) if jaccard._similar(s, o, 75)} <= near and len(near) < 30


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    assert {r.doc_id: r.component_id for r in components(edges).collect()} == {**dict.fromkeys(range(2, 41), 1), 60: 50}


def test_shards_hold_every_row_once(docs, empty, texts):
    rows = shards.write_shards(docs, shards=7, bucket_bytes=5_000).collect()
    assert {r.doc_id: r.text for r in rows} == texts and len(rows) == len(texts)
    counts = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(c == list(range(len(c))) for c in counts) and max(map(len, counts)) - min(map(len, counts)) <= 1
    assert shards.write_shards(empty).count() == 0


def test_token_files_are_read_back(docs, empty, texts):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start, want = Tokenizer.from_file(file), 0, {}
    for i in sorted(texts):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, tokens.END_ID]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    files = tokens.write_tokens(docs, file)
    assert {r.doc_id: tuple(r)[1:] for r in tokens.token_digests(files).collect()} == want
    one = min(i for i in texts if texts[i] == "One two")
    found = [x for x in (tokens.TokenFile(r.path).find(one) for r in files.collect()) if x is not None]
    assert [x.tolist() for x in found] == [[*plain.encode("One two", add_special_tokens=False).ids, tokens.END_ID]]
    assert tokens.read_tokens(files).count() == len(texts)
    assert tokens.token_digests(tokens.write_tokens(empty, file)).count() == 0


def test_pieces_equal_the_library(docs, empty, texts):
    import sentencepiece
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=file)
    for r in pieces.encode_documents(docs, file).collect():
        assert r.piece_ids == plain.encode(texts[r.doc_id] or "") and r.decoded == (texts[r.doc_id] or "")
    with open(file, "rb") as f:
        fst = pieces.PieceTransducer(f.read())
    for text in ("a  b\n\n\tc", "漢字 😀\x00", "   ", "▁ x ▁▁", "aaaaaaaaaaaaa", "if (a): b.c()#d", "<s></s>"):
        assert fst.encode(text).tolist() == plain.encode(text) and fst.decode(fst.encode(text)) == plain.decode(plain.encode(text))
    assert pieces.encode_documents(empty, file).count() == 0


def test_url_rules(spark):
    want = {"http://A.Example.org/es/1": ("block", "example.org/es/"), "https://example.org/en/17?x#y": ("block", "example.org/en/1"),
            "https://example.org/en/2": ("allow", "org/"), "http://x.com/de/": ("block", "com/de/"), "http://x.com/fr": ("allow", None),
            "http://org": ("allow", None), "http://borg/": ("allow", None), "http://casino.net/": ("block", None),
            "http://casinos.net/": ("allow", None), "nothing": ("allow", None), "": ("allow", None), None: ("allow", None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(want)], "page_id long, url string, host string")
    got = urls.filter_urls(pages).orderBy("page_id").collect()
    assert [(r.verdict, r.rule) for r in got] == list(want.values())
    assert (got[0].host, got[0].path) == ("a.example.org", "/es/1") and (got[-1].host, got[-1].path) == ("", "")
    assert urls.filter_urls(pages.limit(0)).count() == 0


def test_disguised_insults_are_scored(spark):
    """The insults and their disguises are made up for the test."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefghinorst", k=rng.randint(3, 7))) for _ in range(300)]
    rows = [(i, " ".join([*rng.choices(vocabulary, k=30), *(["stupid", "idiot"] if i % 4 == 0 else [])]), i % 4 == 0) for i in range(400)]
    hidden = {900: "you 1d1ot", 901: "a stuuuupid one", 902: "s t u p i d", 903: "such an i.d.i.o.t", 904: "nothing here", 905: "", 906: None}
    docs = spark.createDataFrame([r[:2] for r in rows] + list(hidden.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [got[i] for i in hidden] == [1, 1, 1, 1, 0, 0, 0]
    assert sum(got[i] == bad for i, _, bad in rows) >= 0.95 * len(rows)
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0


@pytest.fixture(scope="module")
def marked(spark):
    """Which of some texts are marked toxic, after training on invented prose and made-up insults."""
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghinorst", k=rng.randint(3, 7))) for _ in range(300)]
    insults = ["stupid", "idiot", "loser", "trash", "moron", "ass"]
    rows = [(i, " ".join([*rng.choices(vocabulary, k=30), *(insults if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, bad) for i, _, bad in rows], "doc_id long, toxic int")

    def run(*hidden):
        docs = spark.createDataFrame([r[:2] for r in rows] + [(900 + i, text) for i, text in enumerate(hidden)], "doc_id long, text string")
        got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
        return {text for i, text in enumerate(hidden) if got[900 + i]}
    return run


def test_digits_signs_and_double_letters_hide_no_insult(marked):
    """The disguises are made up for the test."""
    hidden = {"an id10t", "l053r", "such tr45h here", "an idi0+", "a$$", "you a$$!", "(a$$)", "@$$", "stuupid", "id100t", "5tupid!!", "_moron_"}
    plain = {"455 of 1,055", "$455", "nothing", "as", "10:45", "b2b mp3", "$$$", "--- ***"}
    assert marked(*sorted(hidden | plain)) == hidden


def test_letters_written_apart_hide_no_insult(marked):
    """The disguises are made up for the test."""
    hidden = {"what a m o r o n", "y o u i d i o t", "a l.o.s.e.r, really", "a s t u p 1 d o n e", "you a r e t r a s h!", "a b " * 3000 + "i d i o t"}
    plain = {"n o t h i n g", "a s s e t s", "1 2 3 4 5 5", "a a a a a a"}
    assert marked(*sorted(hidden | plain)) == hidden


def test_stretched_insults_are_read_to_their_end(marked):
    """The disguises are made up for the test."""
    hidden = {"st" + "u" * 70 + "pid", "l" + "." * 90 + "oser", "m" + "-_" * 5000 + "oron"}
    assert marked(*sorted(hidden), "n" + "o" * 70 + "thing") == hidden


def test_pipeline_stages_keep_the_columns(spark, texts, tmp_path):
    import corpus_pipeline
    english = {i: t and re.sub(r"\b[ab]\w*", "the", t) for i, t in texts.items()}  # the rules ask for stop words
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in english.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"file:{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "some other words")], "item_id long, text string").write.parquet(f"file:{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), f"file:{tmp_path}").columns == docs.columns
    out = corpus_pipeline.run(spark, f"file:{tmp_path}")
    assert 0 < out.count() < len(texts)

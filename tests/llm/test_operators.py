"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows include nulls, empty texts, repeated rows and columns with clashing names.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from gridlytics.llm import fingerprints
from gridlytics.llm.decontaminate import find_contamination
from gridlytics.llm.graph import connected_components
from gridlytics.llm.language import identify_language, train_language_model
from gridlytics.llm.packing import pack_block, pack_pieces, token_pieces
from gridlytics.llm.passages import remove_repeats
from gridlytics.llm.quality import score_quality, train_quality_model
from gridlytics.llm.shards import contiguous_shards
from gridlytics.llm.similar import similar_documents
from gridlytics.llm.tables import saved
from gridlytics.llm.urls import Rule, judge_urls
from gridlytics.llm.warc import read_archive, record_bytes, write_archive

DOCS = "doc_id long, text string, kept string, mark string"


def invented(seed: int, count: int, vocabulary: int = 4000) -> list[str]:
    """Made-up words."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Documents with copies, near copies, shared passages and odd rows; two columns have clashing names."""
    passage, draw, rows = invented(1, 60), random.Random(5), []
    for i in range(60):
        rows.append(" ".join(invented(100 + i, 30 + 9 * i)))
    for i in range(25):
        near = rows[40].split()
        for _ in range(i):
            near[draw.randrange(len(near))] = f"x{draw.randrange(9999)}"
        rows.append(" ".join(near))
    rows += [" ".join(invented(300 + i, 40) + passage + invented(400 + i, 30)) for i in range(12)]
    rows += [rows[3], rows[3], "", None, "one", "One", "one two three", " \n\t", "é ü ñ", "a b  c\nd\te " * 40]
    return [(i, t, "x", "y") for i, t in enumerate(rows)] + [(3, rows[3], "x", "y"), (None, rows[7], None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(5)


def none_of(docs):
    return docs.where("doc_id = -1")


def test_shards_are_contiguous_balanced_and_gapless(docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    rows = contiguous_shards(docs.select("doc_id", size.alias("n"), F.lit(1).alias("slot")), [F.col("doc_id")], F.col("n"), 5).collect()
    assert len(rows) == docs.count()
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert ids == sorted(ids)
    for shard in range(5):
        own = [r for r in ordered if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 5) <= largest
    assert contiguous_shards(none_of(docs).select("doc_id"), [F.col("doc_id")], F.lit(1), 5).count() == 0


def test_language_is_learned_and_letterless_texts_are_unknown(spark):
    draw = random.Random(2)
    speak = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(12))
    rows = [(i, speak(["the", "ing", "wh"]) if i % 2 else speak(["sch", "ung", "ei"]), "en" if i % 2 else "de") for i in range(80)]
    train = spark.createDataFrame([*rows, (90, None, "en"), (91, "the thing", None)], "doc_id long, text string, lang string")
    model = train_language_model(train)
    assert model.languages == ["de", "en"]
    odd = [(100, None), (101, ""), (102, "12 !? 34"), (103, speak(["the", "ing"])), (104, speak(["sch", "ung"])), (104, "UNGSCHUNG")]
    found = identify_language(spark.createDataFrame(odd, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "de", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    assert train_language_model(none_of(train)).languages == ["und"]


def test_quality_model_tells_held_out_documents_apart(spark):
    clean = [" ".join(invented(i, 40 + i % 50)) for i in range(120)]
    rows = [(i, t if i % 2 else t.replace(" ", "!! ").upper(), i % 2) for i, t in enumerate(clean)]  # shouted text is made up as bad
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = frame.select("doc_id", "label").where("doc_id < 80")
    model = train_quality_model(frame.drop("label"), labels)
    found = {r.doc_id: r.score for r in score_quality(frame.where("doc_id >= 80"), model).collect()}
    assert all((score > 0.5) == (i % 2 == 1) for i, score in found.items()) and len(found) == 40
    odd = score_quality(spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string"), model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(frame, train_quality_model(none_of(frame), labels)).count() == 120


def test_contamination_matches_a_word_by_word_search(spark, docs, texts):
    items = [(1, " ".join(texts[85][1].split()[45:70]).upper()), (2, "one"), (10, " ".join(invented(999, 30))), (11, None), (12, ""), (None, "two three")]
    windows = {}
    for item, text in items:
        words = (text or "").lower().split()
        for s in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[s:s + 10]), set()).add(item)
    want = []
    for i, text, *_ in texts:
        words = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text or "").lower().split()
        hits, found = set(), set()
        for window, owners in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s:s + len(window)]) == window:
                    hits |= set(range(s, s + len(window)))
                    found |= {str(o) for o in owners if o is not None}
        want.append((i, len(words), sorted(hits), sorted(found)))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).drop("mark").collect()
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert any(hits for _, _, hits, _ in want)
    assert find_contamination(none_of(docs), none_of(docs).select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_letters_that_depend_on_their_neighbours_are_found(spark):
    passage = "one two three four five six seven eight ΑΣ.Β eleven twelve"
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "ας β")], "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(7, passage.upper())], "item_id long, text string")).orderBy("doc_id").collect()
    assert [len(r["hits"]) for r in found] == [12, 0] and found[0]["items"] == ["7"]


def test_blocks_reach_aliases_but_not_explicitly_allowed_pages(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://bad.example/x", None), (2, "http://a.example/1", link.format("http://bad.example/x")),
            (3, "http://b.example/1", link.format("http://a.example/1")), (4, "http://good.example/1", link.format("http://bad.example/x")),
            (5, "https://www.bad.EXAMPLE/y/?utm_source=f#top", ""), (6, "http://c.example/1", "<p>canonical</p>"), (7, None, None), (8, "no scheme", None),
            (1, "http://bad.example/x", None), (9, "http://d.example/a/b/page.html?q", link.format("../bad.html")), (10, "http://e.example/", link.format("http://d.example/a/bad.html")),
            (11, "http://f.example/y/1", link.format("bad.html")), (12, "http://g.example", link.format("mailto:bad.example")), (13, "http://f.example/y/bad.html", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [Rule("block", "bad.example"), Rule("allow", "bad.example", "/y"), Rule("allow", "good.example"),
             Rule("block", "e.example"), Rule("block", "f.example", "/y/bad")]
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.page_id, r.verdict) for r in got] == [(1, "block"), (1, "block"), (2, "block"), (3, "block"), (4, "allow"), (5, "allow"), (6, "allow"),
                                                     (7, "allow"), (8, "allow"), (9, "block"), (10, "block"), (11, "block"), (12, "allow"), (13, "block")]
    assert (got[5].host, got[5].path, got[5].rule) == ("www.bad.example", "/y/", "bad.example/y") and got[7].host == ""
    assert judge_urls(pages.where("page_id < 0"), rules).count() == 0


def test_archive_gives_back_every_record(spark, tmp_path):
    rows = [(1, "http://a/\n1", b"same"), (2, "http://a/2", b"same"), (3, None, b"\x00\xff other"), (4, "http://a/4", None), (5, "http://a/5", b""), (5, "http://a/5", b"")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    archive = write_archive(pages, f"{tmp_path}/archive", "2024-01-01T00:00:00Z")
    assert spark.read.parquet(archive.payloads).count() == 3
    records = read_archive(spark, archive).select("*", record_bytes().alias("record")).orderBy("page_id").collect()
    assert [bytes(r.payload) for r in records] == [b"same", b"same", b"\x00\xff other", b"", b"", b""]
    assert [(r.record_type, r.refers_to) for r in records] == [("revisit", 2), ("response", None), ("response", None), ("revisit", 5), ("response", None), ("response", None)]
    assert all(r.verified for r in records)
    assert bytes(records[1].record).endswith(b"Content-Length: 4\r\n\r\nsame\r\n\r\n") and b"http://a/%201\r\n" in bytes(records[0].header)


def test_pieces_hold_every_token_once_and_fill_sequences(spark, docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(path.replace(".tiktoken", ".json"))  # the same vocabulary, in another library
    odd = spark.createDataFrame([(1000, "a  b   c \n d\n\n e\n \nf's x  y  z "), (1001, " lead and trail <|endoftext|> x")], "doc_id long, text string")
    source = docs.select("doc_id", "text").unionByName(odd)
    rows = pack_pieces(saved(token_pieces(source, path, capacity=128, special={"<|endoftext|>": 50256}), "pieces"), capacity=128).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r.start):
        got.setdefault(r.doc_id, {}).setdefault(r.start, bytes(r.ids))
    for i, text in {(r.doc_id, r.text) for r in source.collect()}:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(got[i].values()) == b"".join(n.to_bytes(4, "little") for n in ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 128 and sum(sequences.values()) > 0.9 * 128 * len(sequences)
    assert pack_pieces(saved(token_pieces(none_of(docs), path), "pieces")).count() == 0


def test_differencing_raises_the_number_of_windows_when_one_overflows():
    import numpy as np
    assert len(set(pack_block(np.array([8, 7, 6, 5, 4]), 15))) == 3  # two windows would hold 16 and 14
    assert len(set(pack_block(np.array([60, 60, 60]), 100))) == 3


def components(texts, size, percent):
    """Least id reachable by links, by comparing all pairs."""
    sets = []
    for i, text, *_ in texts:
        words = (text or "").lower().split() if (text or "").isascii() else text.split()
        sets.append((i, {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())))
    label = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets[:a]):
                if label[a] != label[b] and x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    least = {}
    for (i, _), group in zip(sets, label):
        least[group] = min(least.get(group, 10**9), 10**9 if i is None else i)
    return sorted((i is None, i or 0, len(s), least[g] if s else i) for (i, s), g in zip(sets, label))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_match_all_pairs(docs, texts, words, percent):
    got = similar_documents(docs, words, percent).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_shingles, r.component_id) for r in got) == components(texts, words, percent)


def test_similar_documents_of_nothing(docs):
    assert similar_documents(none_of(docs)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, **{i: 200 for i in range(200, 203)}}


def test_sketches_merge_and_estimate(spark):
    a, b = invented(1, 3000, 10**6), invented(2, 3000, 10**6)
    rows = [(" ".join(a), " ".join(a[:2000] + b[:1000])), ("x y", "x y"), (None, ""), ("x y", None)]
    sketch = fingerprints.bottom_k
    x, y = sketch(F.col("a"), 256), sketch(F.col("b"), 256)
    got = spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.resemblance(x, y, 256).alias("r"), fingerprints.containment(x, y, 256).alias("c"), fingerprints.distinct_shingles(x, 256).alias("n"),
        (fingerprints.merge(x, x, 256) == x).alias("same"), fingerprints.to_text(x).alias("t")).collect()
    assert abs(got[0].r - 0.5) < 0.12 and abs(got[0].c - 2 / 3) < 0.15 and abs(got[0].n - 2996) < 600
    assert [r.r for r in got[1:]] == [1.0, 1.0, 0.0] and all(r.same for r in got)
    assert len(got[0].t) == 16 * 256 and got[2].t == ""


@pytest.mark.parametrize("window", [50, 10])
def test_repeated_passages_match_a_search_of_all_windows(docs, texts, window):
    first = {}
    for i, text, *_ in texts:
        words = (text or "").split()
        for s in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[s:s + window])
            first[key] = min(i, first.get(key, i))
    want = []
    for i, text, *_ in texts:
        words, gone = (text or "").split(), set()
        for s in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[s:s + window])] < i:
                gone |= set(range(s, s + window))
        want.append((i is None, i or 0, len(words), len(gone), None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = remove_repeats(docs, window, layout=False).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in got) == sorted(want)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)
    kept = remove_repeats(docs, window).collect()
    assert sorted(" ".join((r.text or "").split()) for r in kept) == sorted(r.text or "" for r in got)
    assert {r.text for r in kept if not r.n_removed} <= {t[1] for t in texts}
    assert remove_repeats(none_of(docs)).count() == 0


def test_short_texts_alone_in_a_partition_stay_whole(spark):
    rows = [(i, " ".join(invented(i, n)), "x", "y") for i, n in enumerate((6, 13, 27, 38))]
    alone = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), DOCS)
    got = remove_repeats(alone).collect()
    assert sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in got) == [(i, t, len(t.split()), 0) for i, t, *_ in rows]

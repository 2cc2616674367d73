"""Operators with exact results, each against a brute-force reading of small made-up tables."""

import datetime as dt
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetflow.llm import (decontamination, near_duplicates, outliers, packing, repeats, revisits, token_files)
from sheetflow.llm.jobs import tokenizer_file
from sheetflow.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_texts() -> list:
    """Invented words in every odd shape: null, empty, blank, short, repeated, long, non-Latin."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aeinorstöé", k=draw.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 40, 90, 200]))) for _ in range(40)]
    base = texts[3] + "\n" + texts[5]
    near = [base.replace(" ", "  ", 1), base + " end", "Start " + base, base[:-30], texts[7] + base, base, base]
    odd = [None, "", " \n ", "one", "The the THE the the the", "a b c d e a b c d e f\n\na b c\na b c", "日本語 " * 90,
           "x" * 450, "line one\nline one\n#$% <tag>|", " ".join(draw.choices(words, k=6000)), "tab\tand\x0bfeed"]
    return texts + near + odd + odd[:3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 5 else None, t, [None, "en", "de"][i % 3], "s", 0) for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_text(rows):
    return {r.text: r for r in rows}


def test_text_statistics(docs):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(again))

    for r in outliers.text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text), r.text


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    draw = random.Random(1)
    plain = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(60, 300)))
             for _ in range(120)]
    symbols = " ".join(f"{w}###" for w in plain[0].split())
    rows = [(i, t, "en", "s", 0) for i, t in enumerate([*plain, symbols, "too short", None])]
    found = {r.doc_id: r for r in outliers.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 123 and all(found[i].kept for i in range(120))
    assert not found[120].kept and not found[120].base_failed
    assert found[121].base_failed and found[122].base_failed and found[122].distance is None


def test_estimates_have_the_least_determinant(spark):
    draw = np.random.default_rng(7)
    names = list(outliers.FEATURES)
    # Most of the made-up rows are strongly correlated; a sixth, fewer than the core leaves out, lie far off in one lump.
    base = draw.normal(size=(400, 1)) + 0.3 * draw.normal(size=(400, len(names)))
    lump = draw.normal(size=(80, len(names))) * 0.5 + np.array([6.0, -6.0] + [0.0] * (len(names) - 2))
    rows = [("en", None, *map(float, x)) for x in np.concatenate([base, lump])]
    table = spark.createDataFrame(rows, ", ".join(["lang_group string", "source_group string", *[f"{n} double" for n in names]]))
    found = outliers.core_estimates(table).collect()
    assert len(found) == 1
    centre = np.array([found[0][f"m_{i}"] for i in range(len(names))])
    assert abs(centre - base.mean(axis=0)).max() < 0.25


@pytest.mark.parametrize("block", [1, 32_000_000])
def test_benchmark_passages(spark, docs, monkeypatch, block):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", max(block, 1500))
    texts = made_texts()
    words = texts[3].split()
    items = [(1, " ".join(words[2:17])), (2, " ".join(words[4:30])), (3, "a B c"), (4, None), (5, "..."), (6, "one"),
             (10, texts[6]), (7, " ".join(words[:5] + words[9:20]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        w = cut(text)
        for i in range(max(len(w) - 12, min(len(w), 1))):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    counts = {r.text: r for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    report = {r.doc_id: r for r in decontamination.contamination_report(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        w, hit, found = cut(text), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if names := windows.get(tuple(w[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= names
        assert {x for a, b in counts[text].hit_spans for x in range(a, b)} == hit
        r = report[i if i != 5 else None]
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    cleaned = decontamination.remove_benchmark_passages(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert decontamination.contamination_report(cleaned, benchmark).where("contaminated").count() == 0


@pytest.mark.parametrize("doublings", [0, 11])
def test_repeated_passages(spark, monkeypatch, doublings):
    monkeypatch.setattr(repeats, "PART_DOUBLINGS", doublings)
    monkeypatch.setattr(repeats, "PART_TEXT_BYTES", 1000)
    # Besides the odd texts: one footer too short to go by itself, one just long enough with its neighbours, in many texts.
    made, draw = made_texts(), random.Random(8)
    footers = ["f" + "".join(draw.choices("abcdefg ", k=n)) for n in (99, 150, 197, 198, 199, 200, 230)]
    made += ["".join(draw.choices("hijklmn ", k=150)) + f + "".join(draw.choices("ab", k=3)) + "".join(draw.choices("xyz", k=120))
             for f in footers for _ in range(12)]
    docs = spark.createDataFrame([(i if i != 5 else None, t) for i, t in enumerate(made)], "doc_id long, text string").repartition(3)
    texts = [(t or "").encode() for t in made]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        covered = np.zeros(len(text) + 1, dtype=int)
        for at in range(len(text) - 199):
            if seen[text[at:at + 200]] > 1:
                covered[at:at + 200] = 1
        r = rows[i if i != 5 else None]
        assert r.kept == bytes(b for b, c in zip(text, covered, strict=False) if not c)
        assert (r.n_bytes, r.n_removed) == (len(text), covered.sum())
        assert r.n_spans == (np.diff(np.concatenate([[0], covered])) == 1).sum()


@pytest.mark.parametrize("block", [2, 256])
def test_near_duplicates(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", block)

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}

    sets = [shingles(t) for t in made_texts()]
    linked = [[i != j and len(a & b) >= 0.8 * len(a | b) and bool(a) for j, b in enumerate(sets)]
              for i, a in enumerate(sets)]
    rows = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs).collect()}
    at = [rows[i if i != 5 else None] for i in range(len(sets))]
    assert [r.n_links for r in at] == [sum(row) for row in linked]
    assert all(at[i].near_class == at[j].near_class for i, row in enumerate(linked) for j, x in enumerate(row) if x)
    lowest = list(range(len(sets)))
    for _ in sets:
        lowest = [min([lowest[i], *(lowest[j] for j, x in enumerate(row) if x)]) for i, row in enumerate(linked)]
    assert len({r.near_class for r in at}) == sum(r.is_first for r in at) == len(set(lowest))


def test_encoder_gives_the_tokenizers_own_ids():
    texts = [t for t in made_texts() if t] + ["İstanbul ΑΣ it's", "x <|endoftext|> y", "1,5 3rd--s ... A.", "\n\nA  b \n"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TextEncoder(tokenizer_file(name))
        assert encoder.way
        for text in texts:
            plain = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain


def ids_of(text, name, end):
    encoder = TextEncoder(tokenizer_file(name))
    return encoder.encode(text) + end.to_bytes(4, "little")


def test_token_files_round_trip(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 500)
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_file("word_bpe_49k.json"), end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch}/ids", keep_ids=True).collect()
    texts = {i if i != 5 else None: t for i, t in enumerate(made_texts())}
    start = 0
    assert len(rows) == len(texts)
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = ids_of(texts[r.doc_id], "word_bpe_49k.json", 2)
        assert (r.ids, r.start, r.n_tokens, r.ids_crc32) == (ids, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    some = token_files.read_documents(spark, f"{scratch}/ids", [0, 17, 9999]).collect()
    assert {r.doc_id: r.ids for r in some} == {i: ids_of(texts[i], "word_bpe_49k.json", 2) for i in (0, 17)}


def test_elias_fano():
    for values in ([], [0], [5, 5, 5], np.cumsum(np.random.default_rng(1).integers(0, 900, 3000)).tolist()):
        code = token_files.EliasFano.from_bytes(token_files.EliasFano.encode(values).to_bytes())
        assert code.to_array().tolist() == list(values)
        assert [code.select(i) for i in range(0, len(values), 7)] == list(values[::7])
    assert len(token_files.EliasFano.encode(values).to_bytes()) < 3000 * 12 / 8 + 60


@pytest.mark.parametrize("windows", [3, 40])
def test_packing(docs, monkeypatch, windows):
    monkeypatch.setattr(packing, "MERGED_IDS", 300)  # fewer than two tasks' open windows hold
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 1, length=64, windows=windows, keep_ids=True).collect()
    texts = {i if i != 5 else None: t for i, t in enumerate(made_texts())}
    for doc, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = ids_of(text, "byte_bpe_50k.json", 1)
        assert b"".join(r.ids for r in pieces) == ids and {r.doc_tokens for r in pieces} == {len(ids) // 4}
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 for r in pieces)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sum(n < 64 for n in filled.values()) <= 1 and max(filled.values()) == 64


def test_revisits(spark):
    draw = random.Random(4)
    day = dt.datetime(2024, 1, 1)
    urls = ["http://A.example.org/x/", "https://a.example.org:443/x#top", "http://a.example.org/x?utm_source=f", "http://b.example/",
            "http://b.example?q=1&p=2", "https://b.example/?p=2&q=1", None, "nonsense"]
    # Made-up captures; one address holds most of them.
    rows = [(i, urls[0] if draw.random() < 0.6 else draw.choice(urls), None if i == 9 else day + dt.timedelta(draw.randint(0, 60)),
             draw.choice([200, 304, 304, 404]), draw.choice(['"a"', 'W/"a"', '"b"', None]), draw.choice(["d1", "d2", None]),
             None if i == 8 else {"date": str(i), "content-length": "0"}) for i in range(300)]
    captures = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, etag string, "
                                           "last_modified string, headers map<string,string>").repartition(5)
    key = {r.record_id: r.k for r in captures.select("record_id", revisits.canonical_url(F.col("url")).alias("k")).collect()}
    found = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert set(found) == {r[0] for r in rows if r[3] == 304}
    for i, r in found.items():
        _, _, at, _, tag, date, headers = rows[i]
        earlier = [x for x in rows if x[3] == 200 and key[x[0]] and key[x[0]] == key[i] and at and x[2] and x[2] < at]
        if not earlier:
            assert (r.response_id, r.outcome) == (None, "missing")
            continue
        best = max(earlier, key=lambda x: (x[2], x[0]))
        assert r.response_id == best[0]
        pair = (tag, best[4]) if tag and best[4] else (date, best[5])
        same = None if None in pair else pair[0].removeprefix("W/") == pair[1].removeprefix("W/")
        assert r.outcome == {None: "unchecked", True: "confirmed", False: "changed"}[same]
        if same is not False:
            assert r.headers == {**(best[6] or {}), **({"date": headers["date"]} if headers else {})}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert outliers.judge_documents(none).count() == 0
    assert decontamination.contamination_report(none, items).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json"), 1).count() == 0

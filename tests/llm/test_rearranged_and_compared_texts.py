"""Middle filling, winnowing and the comparison of sources, each against a plain version.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import winnowing
from ledgerloom.llm.divergence import source_divergence
from ledgerloom.llm.middle_filling import ChunkCache, TokenEnds, chunk_starts, fill_in_middle, restored_text
from ledgerloom.llm.winnowing import fingerprint_texts, likeness, winnow, with_next_text

SCHEMA = "doc_id long, text string, lang string, source string, form string, times string"
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def written(draw: random.Random, words: int) -> str:
    parts = ["ba", "No", "ti!", "Été", "日本", "lu", "x-y", "😀"]
    return "".join("".join(draw.choices(parts, k=draw.randint(1, 3))) + draw.choice([" ", "\n\t", "  "]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    rows = [(i, written(draw, draw.choice([1, 3, 40, 400])), draw.choice(["en", "fr"]), f"s{i % 4}", "a", "b") for i in range(80)]
    passage = written(draw, 900)
    rows += [(100 + i, written(draw, 5) + passage, "en", "s1", None, None) for i in range(6)]
    rows += [(200, None, None, None, None, None), (201, "", "de", "only", None, None), (202, " \n ", "de", "only", None, None)]
    rows += [(203, "has <S> inside", "en", None, None, None), (204, "a" * 70_000, "en", "s2", None, None)]
    rows += [rows[2], rows[2], (None, "no id", "en", "s1", None, None), (None, None, "en", "s1", None, None)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rearranged(doc_id, text):
    ends = [0, *(m.end() for m in TOKEN.finditer(text))]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(ends) - 1, "plain", text
    low, high = sorted((ends[one % len(ends)], ends[two % len(ends)]))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < 80:
        return len(ends) - 1, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_cut_at_the_drawn_tokens_and_texts_come_back(documents, rows):
    got = fill_in_middle(documents).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    want = Counter((doc_id, *rearranged(doc_id, text or ""), text or "") for doc_id, text, *_ in rows)
    assert Counter((r.doc_id, r.n_tokens, r.form, r.output, r.restored) for r in got) == want
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_token_ends_do_not_depend_on_where_chunks_begin():
    draw = random.Random(1)
    for words in (0, 1, 2, 30):
        text = written(draw, words) if words != 1 else "word"
        raw, want = text.encode(), [0, *(len(text[: m.end()].encode()) for m in TOKEN.finditer(text))]
        for _ in range(20):
            starts = sorted({0, *draw.choices(range(len(raw)), k=5)}) if raw else []
            ends = TokenEnds(raw, starts, ChunkCache())
            assert [ends[k] for k in range(ends.count + 1)] == want


def test_shared_passages_have_the_same_chunks():
    draw = random.Random(2)
    passage = written(draw, 2000).encode()
    chunks = []
    for before in (b"", b"other words first "):
        data = np.frombuffer(before + passage, dtype=np.uint8)
        starts = [*chunk_starts(data, np.array([0, len(data)])).tolist(), len(data)]
        chunks.append([bytes(data[a:b]) for a, b in zip(starts, starts[1:])])
    assert len(chunks[0]) > 5 and chunks[0][1:] == chunks[1][-len(chunks[0]) + 1 :]


def kept_runs(text: bytes, gram: int, window: int) -> list[int]:
    """Winnowing as defined, with the hashes of single runs of bytes."""
    count = len(text) - gram + 1
    if count < 1:
        return [0] if text else []
    hashes = [int(winnowing.gram_hashes(np.frombuffer(text[i : i + gram], dtype=np.uint8), gram)[0]) for i in range(count)]
    chosen = set()
    for low in range(max(1, count - window + 1)):
        some = hashes[low : low + window]
        chosen.add(low + max(i for i, h in enumerate(some) if h == min(some)))
    return sorted(chosen)


def test_smallest_hash_of_every_window_is_kept():
    draw = random.Random(3)
    texts = [b"", b"short", b"a" * 60, *(written(draw, n).encode() for n in (1, 4, 9, 60)), b""]
    data, offsets = np.frombuffer(b"".join(texts), dtype=np.uint8), np.append(0, np.cumsum([len(t) for t in texts]))
    for gram, window in ((12, 32), (5, 7), (3, 1)):
        hashes, places, bounds = winnow(data, offsets, gram, window)
        got = [places[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert got == [kept_runs(t, gram, window) for t in texts]
        assert len(hashes) == len(places)


def test_texts_with_a_common_passage_share_a_hash(spark):
    draw = random.Random(4)
    passage = "".join(draw.choices("abcdefgh ", k=winnowing.GRAM + winnowing.WINDOW - 1))
    pairs = [tuple(written(draw, 9) + passage + written(draw, 9) for _ in "ab") for _ in range(30)]
    found = fingerprint_texts(spark.createDataFrame(pairs, "a string, b string"), "a", "b")
    assert all(r[0] > 0 for r in found.select(likeness(F.col("a"), F.col("b"))).collect())


@pytest.mark.parametrize("group", [10_000, 7])
def test_every_document_finds_the_next_one(documents, rows, monkeypatch, group):
    monkeypatch.setattr(winnowing, "GROUP_ROWS", group)
    order = sorted(((-1 if i is None else i), t or "") for i, t, *_ in rows)
    want = Counter((i, t, order[(at + 1) % len(order)][1]) for at, (i, t) in enumerate(order))
    got = with_next_text(documents).collect()
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.text, r.next_text) for r in got) == want


def test_source_differences_match_plain_arithmetic(documents, rows):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    times, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        times[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    want = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        in_lang = shares(sum((c for (l, _), c in times.items() if l == lang), Counter()))
        sources = {s: shares(c) for (l, s), c in times.items() if l == lang}
        for source, p in sources.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in sources.items() if o != source]
            more = [t for t in kept if times[lang, source][t] and p[t] > in_lang[t]]
            over = [(-((p[t] - in_lang[t]) ** 2 // in_lang[t]), t.encode()) for t in more]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:5])):
                want += [(lang, source, part, item.decode(), -value, at + 1) for at, (value, item) in enumerate(found)]
    assert Counter(map(tuple, source_divergence(documents, top_terms=5).collect())) == Counter(want)
    assert {w[0] for w in want} >= {"", "en", "fr"} - {""}


def test_empty_tables(nothing):
    assert fill_in_middle(nothing).count() == 0
    assert fingerprint_texts(with_next_text(nothing), "text").count() == 0
    assert source_divergence(nothing).count() == 0

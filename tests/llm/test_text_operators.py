"""The text operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import exact_copies, queries, set_join, sharding, token_files
from ledgerloom.llm.decontamination import find_leaks, fit, read_items
from ledgerloom.llm.language_model import score_texts
from ledgerloom.llm.languages import codewords, identify_languages
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.sentence_pieces import encode_texts
from ledgerloom.llm.toxicity import score_toxicity, train, word_numbers

SCHEMA = "doc_id long, text string, score string, row string"
SYLLABLES = ["ba", "no", "ti", "re", "lu", "ka", "mo", "shi", "ve", "po"]


def invented(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    rows = [(i, invented(draw, draw.choice([1, 3, 20, 90])), "x", "y") for i in range(60)]
    passage = invented(draw, 40)
    rows += [(100 + i, f"{passage} {invented(draw, 30)}", None, None) for i in range(20)]
    original = invented(draw, 80).split()
    for i in range(40):
        words = list(original)
        for _ in range(i % 7):
            words[draw.randrange(80)] = "edited"
        rows.append((200 + i, " ".join(words), None, None))
    rows += [rows[3], rows[3], (None, None, None, None), (300, None, "", ""), (301, "", None, None), (302, " \n\t", None, None)]
    rows += [(303, "Été  naïve  日本語 😀 ▁", None, None), (304, invented(draw, 9000), None, None), (None, rows[4][1], None, None)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} - {()}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize("block", [1_000_000, 1500])
def test_similar_sets_match_all_pairs(documents, rows, monkeypatch, block):
    monkeypatch.setattr(set_join, "CLUSTER_SHINGLES", block)
    sets = [shingles(r[1], 4) for r in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    want = Counter((r[0], len(s), smallest[x], n) for r, s, x, n in zip(rows, sets, label, links))
    assert Counter(tuple(r) for r in set_join.jaccard_components(documents, 4, 85).collect()) == want


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("deal", [0, 1])
def test_linked_sets_share_a_mark(percent, deal):
    draw = np.random.default_rng(percent + deal)
    for size in [*range(2, 40), 90, 400, 3000]:
        for _ in range(10):
            numbers = np.unique(draw.integers(0, 1 << 63, 2 * size).astype(np.uint64))
            one, spare = numbers[::2], numbers[1::2]
            most = len(one) * (100 - percent) // 100
            dropped, added = int(draw.integers(0, most + 1)), int(draw.integers(0, most + 1))
            other = np.sort(np.append(draw.permutation(one)[dropped:], spare[:added]))
            overlap = len(one) - dropped
            if dropped + added and 100 * overlap >= percent * (len(one) + added):
                marks = [set_join.part_marks(s, percent, deal) for s in (one, other)]
                assert len(np.intersect1d(*marks)), (size, dropped, added)


def test_texts_chained_by_single_passages_are_divided(spark):
    draw = np.random.default_rng(5)
    passage = draw.integers(0, 1 << 63, 30)
    texts = [np.append(passage, draw.integers(0, 1 << 63, 270)) for _ in range(20)]
    texts.append(np.append(texts[-1][:-1], 7))
    rows = [(key, 0, np.unique(text.astype(np.uint64)).tobytes()) for key, text in enumerate(texts)]
    sets = spark.createDataFrame(rows, "key long, cluster long, shingles binary")
    assert sorted(tuple(r) for r in set_join.divide_clusters(sets, 85, 0).collect()) == [(19, 19), (20, 19)]


@pytest.mark.parametrize("bits", [64, 2])
def test_equal_texts_also_when_fingerprints_collide(documents, rows, bits):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    want = Counter()
    for plain, members in groups.items():
        best = min(members)
        for _, missing, doc_id in members:
            digest = hashlib.sha256(plain.encode()).hexdigest()
            want[None if missing else doc_id, None if best[1] else best[2], len(members), digest] += 1
    got = exact_copies.equal_text_groups(documents, fingerprint_bits=bits).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_copies_are_dropped_also_when_later_scans_are_split_differently(spark, scratch):
    texts = [f"text {i // 2}" for i in range(24)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table.repartitionByRange(24, "doc_id").write.parquet(f"{scratch}/documents")
    kept = corpus_pipeline.keep_one_of_equal(spark, spark.read.parquet(f"{scratch}/documents"), scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert sorted(r.text for r in kept.collect()) == sorted(set(texts))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_fingerprints_of_chunks_combine():
    data = np.frombuffer(bytes(range(256)) * 9, dtype=np.uint8)
    offsets = np.array([0, 700, 700, len(data)])
    whole = exact_copies.text_fingerprints(data, offsets, chunk=1 << 20)
    assert (exact_copies.text_fingerprints(data, offsets, chunk=64) == whole).all()


def test_shards_are_near_equal_and_numbered_without_gaps(documents, rows):
    got = sharding.shard_by_bytes(documents, 4).collect()
    want = Counter((r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    places = defaultdict(list)
    for r in got:
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_a_new_shard_takes_little_more_than_its_share(spark):
    loads = spark.range(400).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 17 + 5).alias("bytes"))
    old = sharding.map_slots(loads, 8)
    new = sharding.map_slots(loads, 9, old)
    both = new.join(old.withColumnRenamed("shard", "before"), "virtual_slot").join(loads, "virtual_slot").collect()
    filled = Counter()
    for r in both:
        filled[r.shard] += r.bytes
    assert len(both) == 400 and max(filled.values()) - min(filled.values()) <= 21
    assert sum(r.bytes for r in both if r.shard != r.before) <= sum(filled.values()) / 9 * 1.3


def test_pieces_are_those_of_the_library_and_restore_the_text(documents, rows):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = encode_texts(documents, path).collect()
    assert len(got) == len(rows) and all(r.restored for r in got)
    text = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    for r in got:
        if r.doc_id is not None and "▁" not in text[r.doc_id]:  # the library turns this sign into a space
            assert r.pieces == library.encode(text[r.doc_id])


def test_long_words_are_encoded_like_short_ones(spark):
    draw = random.Random(5)
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFXYZ0123456789+/=_-日本語中文éß😀"
    texts = ["".join(draw.choices(signs, k=n)) for n in (70, 400, 3000)]
    texts += ["a" * 700, "=-" * 300, " " * 200 + "x" * 90, "吾輩は猫である。名前はまだ無い。" * 40, "internationalization" * 30]
    path = queries.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*enumerate(texts), (90, "x" * 40 + "▁" + "y" * 40)]
    got = {r.doc_id: r for r in encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    assert all(r.restored for r in got.values())
    for number, text in enumerate(texts):
        assert got[number].pieces == library.encode(text)


def test_token_files_hold_every_text_in_order(documents, rows, scratch):
    path = queries.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    files = token_files.write_tokens(documents, path, 2, f"file://{scratch}/tokens")
    got = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    ids = [tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows]
    want = Counter((r[0], len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for r, i in zip(rows, ids))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    first = files.orderBy("start").first()
    tokens, mask = token_files.read_sequence(first.path.removeprefix("file://"), 0)
    assert len(tokens) == len(mask) == token_files.SEQUENCE
    assert zlib.crc32(tokens[mask][: got[0].n_tokens].astype("<u4")) == got[0].ids_crc32


def test_language_model_counts_and_beats_smoothed_words(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choice(["the red", "a blue"]) + " " + draw.choice(SYLLABLES) for _ in range(50))) for i in range(40)]
    rows += [(90, None), (91, "Unseen WORDS")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(table, F.col("doc_id") < 30).collect()}
    counts = Counter(w for i, t in rows if i < 30 for w in [*t.lower().split(), "\0"])
    total, kinds = sum(counts.values()), len(counts)
    for doc_id, text in rows:
        words = [*(text or "").lower().split(), "\0"]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        r = got[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base)
    assert sum(got[i].score for i in range(30, 40)) > sum(got[i].base_score for i in range(30, 40))


def test_language_model_knows_which_word_follows_which(spark):
    rows = [(i, ["red apple", "blue plum"][i % 2]) for i in range(40)]
    rows += [(50, "red apple"), (51, "red plum"), (52, "blue plum"), (53, "blue apple")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") < 50).collect()}
    assert got[50] > got[51] + 1
    assert got[52] > got[53] + 1


def test_leaks_are_found_word_for_word_and_reworded(spark):
    draw = random.Random(2)
    items = [(i, f"{invented(draw, 30)}. {invented(draw, 4)}.") for i in range(8)]
    reworded = items[1][1].split()
    reworded[3], reworded[11], reworded[17] = "other", "new", "words"
    documents = [(i, invented(draw, 300)) for i in range(30)]
    documents += [(50, f"{invented(draw, 200)} {items[0][1].upper()} {invented(draw, 20)}"), (51, " ".join(reworded)), (52, None)]
    found = find_leaks(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame([*items, (9, None), (10, "...")], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(50, 0), (51, 1)}


def test_short_items_are_found_as_they_stand(spark):
    documents = [(1, "Where? ΟΔΟΣ, green (house) there"), (2, "green été house"), (3, "green"), (4, "house"), (5, None)]
    items = [(1, "ΟΔΟΣ GREEN house"), (2, "Green ÉTÉ"), (3, "green house other"), (4, "green house")]
    found = find_leaks(
        spark.createDataFrame(documents, "doc_id long, text string").coalesce(1),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 4), (2, 2)}


def test_directions_depend_on_all_items_and_on_no_choice_of_documents(spark):
    words = [f"w{n}" for n in range(60)]
    items = spark.createDataFrame([(n, " ".join(words[n : n + 12])) for n in range(48)], "item_id long, text string")
    projections = []
    for order in (words, words[::2] + words[1::2]):  # each word once, in other company
        _, index, _ = read_items(items.collect())
        fit(index, spark.createDataFrame([(" ".join(order[:32]),), (" ".join(order[32:]),)], "text string"))
        projections.append(index.project)
    assert np.array_equal(*projections)


def test_leaks_are_found_where_copies_make_their_words_frequent(spark):
    draw = random.Random(6)
    item = invented(draw, 40)
    documents = [(i, f"{invented(draw, 10)} {item} {invented(draw, 10)}") for i in range(20)]
    documents += [(100 + i, invented(draw, 150)) for i in range(40)]
    other = [(i, invented(draw, 30)) for i in range(1, 5)]
    found = find_leaks(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame([(0, item), *other], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 0) for i in range(20)}


def test_long_items_are_found(spark):
    draw = random.Random(8)
    items = [(i, " ".join("".join(draw.choices(SYLLABLES, k=5)) for _ in range(2000))) for i in range(6)]
    documents = [(i, f"{invented(draw, 45)} {text} {invented(draw, 70)}") for i, text in items]
    documents += [(100 + i, invented(draw, 300)) for i in range(20)]
    found = find_leaks(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}


def test_codewords_differ_in_several_places():
    for languages in (3, 4, 5, 12):
        code = codewords(languages)
        apart = [(code[i] != code[j]).sum() for i in range(languages) for j in range(i)]
        assert min(apart) >= (2 if languages == 3 else 4)


def test_classifiers_hold_on_unseen_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = queries.document_languages(spark, root).join(table, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    for query, column, least in ((queries.toxic_documents, "toxic", 0.9), (queries.document_quality, "quality", 0.9)):
        judged = query(spark, root).join(labels, "doc_id").where("held_out")
        assert judged.agg(F.avg((F.col(column) == F.col("predicted")).cast("int"))).first()[0] > least


def test_a_rare_language_is_recognised(spark):
    greek = ["η γάτα κοιμάται στον ήλιο κάθε πρωί", "το βιβλίο είναι πάνω στο μεγάλο τραπέζι", "αύριο θα πάμε όλοι μαζί στη θάλασσα"]
    draw = random.Random(11)
    rows = [(i, invented(draw, 12), ["xa", "xb"][i % 2]) for i in range(6000)]
    rows = [(i, t if lang == "xa" else t.replace("a", "ö"), lang) for i, t, lang in rows]
    rows += [(9000 + i, t, "el") for i, t in enumerate(greek)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([(1, "ο σκύλος τρέχει στο πάρκο"), (2, rows[2][1])], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(new, labelled).collect()} == {1: "el", 2: "xa"}


def test_swapping_groups_keeps_neutral_mentions_clean():
    draw = random.Random(3)
    texts = [f"{invented(draw, 6)} immigrants {'awful' if i % 10 else ''}" for i in range(60)] + [invented(draw, 8) for _ in range(200)]
    labels = np.array([1.0] * 60 + [0.0] * 200)
    sets = [np.unique(word_numbers(tuple(t.split()))) for t in texts]

    def weight(penalty):
        words, weights, _ = train(sets, labels, penalty)
        return weights[np.searchsorted(words, word_numbers(("immigrants",))[0])]

    assert weight(10.0) < 0.3 * weight(0.0)


def test_empty_tables_and_odd_rows(spark, documents, rows, nothing, scratch):
    pieces, words = queries.tokenizer_file("piece_bpe_32k.model"), queries.tokenizer_file("word_bpe_49k.json")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, label int")
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    runs = [
        set_join.jaccard_components,
        exact_copies.equal_text_groups,
        lambda d: sharding.shard_by_bytes(d, 3),
        lambda d: encode_texts(d, pieces),
        lambda d: token_files.tokenize_corpus(d, words, 2),
        lambda d: score_texts(d, F.lit(True)),
        lambda d: identify_languages(d, d.withColumn("lang", F.lit(None).cast("string"))),
        lambda d: score_toxicity(d, d, labels),
        lambda d: score_quality(d, d, labels),
    ]
    for run in runs:
        assert run(nothing).count() == 0
        assert run(documents).count() == len(rows)
    assert find_leaks(nothing, items).count() == find_leaks(documents, items).count() == 0


def test_links_inside_a_block_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(set_join, "CLUSTER_SHINGLES", 40)
    draw = random.Random(12)
    for copies in (2, 3):
        words = invented(draw, 90).split()
        rows = [(i, " ".join([*words[:i], "edited", *words[i + 1 :]])) for i in range(copies)]
        got = set_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
        assert {(r.component_id, r.n_links) for r in got} == {(0, copies - 1)}


def test_quality_does_not_depend_on_how_the_rows_are_split(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(f"{root}/documents.parquet")
    labels = queries.quality_labels(spark, root)
    one, other = (
        {r.doc_id: r.score for r in score_quality(d, d, labels).collect()}
        for d in (table, table.repartition(5, F.hash("doc_id")))
    )
    assert one == pytest.approx(other, abs=1e-6)


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    """Five stages over planted rows; what stays does not depend on the order of the rows."""
    draw = random.Random(13)
    good = [invented(draw, 60) for _ in range(30)]
    poor = [" ".join(["!!! $$$ ###"] * 20 + [str(i)]) for i in range(30)]
    item = invented(draw, 30)
    rows = [(i, t) for i, t in enumerate(good + poor)]
    rows += [(100, good[0].replace(" ", "  ")), (101, f"{good[1]} more"), (102, f"{invented(draw, 20)} {item}"), (None, good[2])]
    kept = []
    for place, table in enumerate((rows, rows[::-1])):
        root = f"{scratch}/{place}"
        documents = spark.createDataFrame(table, "doc_id long, text string").withColumn("file", F.lit("own column"))
        documents.repartition(3).write.parquet(f"{root}/documents.parquet")
        labels = [(i, int(i < 30), 0) for i in range(60)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        kept.append(sorted((r.doc_id for r in corpus_pipeline.run(spark, root).collect()), key=str))
    assert kept[0] == kept[1] == sorted([*range(2, 30), 100, 101], key=str)

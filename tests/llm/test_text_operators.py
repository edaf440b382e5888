"""Text operators against brute force, round trips and odd rows.  All texts are made up for the tests."""

import random
import textwrap
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from bedside.llm import (
    language_id,
    licenses,
    near_duplicates,
    nearest_vectors,
    packing,
    quality_neighbours,
    quality_rules,
    sentence_pieces,
    token_files,
    toxicity,
)
from bedside.llm.tokens import default_pieces, default_tokenizer

ENGLISH = "the weather was fine and they walked through the old town with their friends"
GERMAN = "das Wetter war schön und sie gingen mit ihren Freunden durch die alte Stadt"


def shuffled(text, seed):
    words = text.split()
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for i in range(60):
        clean = shuffled(ENGLISH if i % 2 else GERMAN, i)
        rows.append((i, clean + (" you idiot" if i % 3 == 0 else ""), "en" if i % 2 else "de", int(i % 3 == 0), 1))
        rows.append((100 + i, " ".join(w + "###" for w in clean.split()), "en" if i % 2 else "de", 0, 0))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")


def test_languages(spark, labelled, odd_documents):
    profiles = language_id.learn_profiles(labelled)
    found = labelled.select("lang", language_id.language_of(F.col("text"), profiles).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang_pred"] for r in found)
    odd = odd_documents.select("doc_id", language_id.language_of(F.col("text"), profiles).alias("p")).collect()
    assert {r["doc_id"] for r in odd if r["p"]["lang_pred"] == "und"} == {1, 2, 3}
    assert language_id.learn_profiles(labelled.limit(0)).predict(["text"])[0] == ["und"]


def test_short_clean_texts_stay_in_the_corpus(spark, labelled):
    texts = [(900, "Hm."), (901, "A."), (902, "Zzz qqq"), (903, "123"), (904, "\u4e00\u9fa5" * 200)]
    rows = spark.createDataFrame([(i, text, None) for i, text in texts], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, labelled.select("doc_id", "text", "lang").union(rows), "")
    assert {r["doc_id"] for r in kept.where("doc_id >= 900").collect()} == {900, 901, 902}


def test_a_single_letter_is_enough_for_a_language(labelled):
    names, scores = language_id.learn_profiles(labelled).predict(["A.", "I", "1 a", "", "12."])
    assert set(names[:3]) <= {"de", "en"} and names[3:] == ["und", "und"] and (scores[3:] == 0).all()


def test_toxicity_finds_plain_and_gapped_insults(spark, labelled, odd_documents):
    model = toxicity.learn_toxicity(labelled)
    assert (model.score([f"{ENGLISH} idiot", f"{ENGLISH} i.d.i.o.t", f"{ENGLISH} i d i o t"]) > 0.5).all()
    assert (model.score([ENGLISH, GERMAN, ""]) < 0.5).all()
    scores = odd_documents.select(toxicity.toxicity_of(F.col("text"), model).alias("s")).collect()
    assert len(scores) == 10 and all(0 <= r["s"] <= 1 for r in scores)


def test_toxicity_learns_insults_of_a_rare_language(spark):
    texts = [shuffled(ENGLISH, i) for i in range(1500)] + [shuffled(GERMAN, i) for i in range(500)]
    texts += [f"{shuffled(ENGLISH, i)} you idiot" for i in range(300)] + [f"{shuffled(GERMAN, i)} du Dummkopf" for i in range(6)]
    rows = [(i, text, int(i >= 2000)) for i, text in enumerate(texts)]
    marks = toxicity.choose_landmarks(spark.createDataFrame(rows, "row long, text string, toxic int"), 8)
    assert "idiot" in marks and "dummkopf" in marks


def test_quality_by_neighbours(spark, labelled, odd_documents):
    model = quality_neighbours.learn_neighbours(labelled)
    scored = labelled.select("quality", quality_neighbours.quality_of(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= 0.5) == bool(r["quality"]) for r in scored)
    assert odd_documents.select(quality_neighbours.quality_of(F.col("text"), model)).count() == 10


def test_rules_keep_prose_and_drop_symbols(spark, labelled, odd_documents):
    texts = labelled.withColumn("text", F.concat_ws(" ", "text", F.lit(ENGLISH), F.lit("and nothing more was said")))
    kept = quality_rules.judge_quality(texts).join(labelled.select("doc_id", F.col("quality").alias("label")), "doc_id")
    assert kept.where((F.col("label") == 1) & ~F.col("kept")).count() == 0
    odd = {r["doc_id"]: r for r in quality_rules.judge_quality(odd_documents).collect()}
    assert odd[1]["n_words"] == 0 and odd[1]["base_failed"] and not odd[1]["kept"]
    assert odd[6]["n_repeat_words"] == 50_000 and odd[7]["n_words"] == 3
    assert quality_rules.judge_quality(odd_documents.limit(0)).count() == 0


def test_golay_keys_meet_for_every_pair_up_to_two_bits_apart():
    rng = np.random.default_rng(3)
    prints = rng.integers(-(2**63), 2**63 - 1, 3000)
    for bits in (1, 2):
        flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, bits, False).astype(np.uint64)) for _ in prints])
        homes, _ = near_duplicates.segment_keys(prints)
        _, reach = near_duplicates.segment_keys(prints ^ flips.view(np.int64))
        assert (homes[:, :, None] == reach.reshape(-1, 3, 6)).any((1, 2)).all()


@pytest.mark.parametrize("crowded", [64, 1])
def test_linked_fingerprints_form_the_components_of_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    rng = random.Random(5)
    prints = [rng.getrandbits(63) for _ in range(40)]
    for _ in range(160):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    prints = sorted(set(prints))
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    nodes = spark.createDataFrame(list(zip(prints, range(len(prints)))), "fingerprint long, first_id long")
    pairs = near_duplicates.close_pairs(nodes)
    linked = near_duplicates.smallest_reachable(nodes, "fingerprint", "first_id", pairs).collect()
    assert {r["fingerprint"]: r["component_id"] for r in linked} == {p: root(i) for i, p in enumerate(prints)}


def test_near_duplicates_of_odd_rows(spark, odd_documents):
    groups = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(odd_documents).collect()}
    assert groups[1]["fingerprint"] == "0" * 16 and {groups[i]["component_id"] for i in (1, 2, 3)} == {1}
    assert groups[5]["component_id"] == 4


def test_packed_pieces_hold_every_token_once(spark, odd_documents):
    pieces = packing.pack_texts(odd_documents, default_tokenizer()).orderBy("doc_id", "start").collect()
    lengths = {}
    for p in pieces:
        lengths[p["sequence_id"]] = lengths.get(p["sequence_id"], 0) + p["length"]
    assert all(n == 1024 or n & (n - 1) == 0 for n in lengths.values())
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = array("I", b"".join(p["ids"] for p in pieces if p["doc_id"] == 6)).tolist()
    assert ids == [*tokenizer.encode("word " * 50_000).ids, 0]


def test_examples_stay_whole_within_all_limits(spark):
    rng = random.Random(1)
    rows = [(i, bytes(4 * n), rng.randrange(n + 1)) for i in range(300) for n in [rng.randrange(1, 90)]]
    limits = packing.Limits(tokens=100, segments=3, loss_tokens=60)
    rows = [(i, ids, min(loss, 60)) for i, ids, loss in rows]
    packed = packing.pack_examples(spark.createDataFrame(rows, "doc_id long, ids binary, loss_tokens long"), limits)
    packed = packed.join(spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, loss long"), "doc_id")
    most = packed.groupBy("sequence_id").agg(F.sum("length").alias("t"), F.count("*").alias("s"), F.sum("loss").alias("l"))
    assert tuple(most.agg(F.max("t") <= 100, F.max("s") <= 3, F.max("l") <= 60).first()) == (True, True, True)
    assert packed.count() == 300


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(0).integers(0, 2**width, 1001).astype("<u4")
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-1001 * width // 8) and (token_files.unpack_bits(packed, 1001, width) == ids).all()


def test_documents_of_a_token_file_in_order_and_alone(tmp_path):
    rng = np.random.default_rng(1)
    documents = [(i, rng.integers(0, 50_000, n).astype("<u4")) for i, n in enumerate([1, 200_000, 1, 4095, *[900] * 200, 4096])]
    token_files.write_file(f"file:{tmp_path}", "part", ((i, ids.tobytes()) for i, ids in documents), 16)
    held = token_files.TokenFile.open(f"file:{tmp_path}", "part")
    for (doc_id, ids), (found, start, read) in zip(documents, held.documents(), strict=True):
        assert found == doc_id and (read == ids).all() and (held.ids(start, start + len(ids)) == ids).all()


def test_token_files_give_the_tokens_back_in_order(spark, odd_documents, tmp_path):
    files = token_files.write_token_files(odd_documents, str(tmp_path), default_tokenizer())
    rows = token_files.read_token_files(files, str(tmp_path)).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7, 8]
    encode = Tokenizer.from_file(default_tokenizer()).encode
    assert array("I", rows[8]["ids"]).tolist() == [*encode("a  b\n\n  c ").ids, 0]


def test_pieces_match_the_library_and_decode_back():
    encoder, model = sentence_pieces.PieceEncoder(default_pieces()), SentencePieceProcessor(model_file=default_pieces())
    rng, parts = random.Random(4), ["a", "the", "ing", " ", "  ", "\n", "日", "é", "ﬁ", "1", "er", "!", "www"]
    texts = ["", " ", ENGLISH, GERMAN, *("".join(rng.choices(parts, k=12)) for _ in range(500))]
    ids = [array("I", x).tolist() for x in encoder.encode(texts)]
    assert ids == model.encode(texts) and [encoder.decode(x) for x in ids] == texts


def test_licenses_differ_only_in_form(spark):
    rows = [
        (1, "RELEASED under the MIT licence"), (2, "Copyright (c) 2020 Somebody\nReleased under\nthe MIT License."),
        (3, "some text\nAll rights reserved.\nmore"), (4, "Released under the MITT License."), (5, None), (6, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.scan_licenses(documents, licenses.known_licenses(spark)).collect()
    assert {(r["doc_id"], r["line"]) for r in found} == {(1, 0), (1, 1), (2, 0), (3, 2)}


def test_full_licenses_are_found_inside_longer_texts(spark):
    texts = licenses.license_texts()
    rows = [(i, f"Some words first.\n\nCopyright (c) 2020 Somebody\n\n{text}\nand more after") for i, (_, text) in enumerate(texts)]
    rows += [(100 + i, "intro\n" + "\n".join(textwrap.wrap(text, 50)) + "\nend") for i, (_, text) in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["line"], r["license_id"]) for r in licenses.scan_licenses(documents, licenses.known_licenses(spark)).collect()}
    assert {(i, 5, name) for i, (name, _) in enumerate(texts)} <= found
    assert {(100 + i, 2, name) for i, (name, _) in enumerate(texts)} <= found


def test_licenses_with_other_holders_and_after_copyright_statements(spark):
    bsd = dict(licenses.license_texts())["BSD-3-Clause"]
    bsd = bsd.replace("the University", "Some Company Inc.").replace("REGENTS", "COPYRIGHT HOLDERS").replace("1. ", "* ")
    rows = [
        (1, "Copyright (c) 2024 X. All rights reserved."), (2, f"text\n{bsd}"),
        (3, "text\n(c) 2024 X Inc. All rights reserved. Released under the\nMIT License.\nmore"),
        (4, "text\nCopyright 2024 X"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.scan_licenses(documents, licenses.known_licenses(spark)).collect()
    own = "LicenseRef-proprietary"
    assert {tuple(r) for r in found} == {(1, 0, own), (1, 1, own), (2, 2, "BSD-3-Clause"), (3, 2, own), (3, 2, "MIT")}


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 240)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest(vectors, F.col("vec_id") % 20 == 0).collect()
    matrix = np.array([r[1] for r in rows], np.float32).astype(float)
    for query in range(0, 240, 20):
        scores = (matrix * matrix[query]).sum(1)
        best = [int(i) for i in np.lexsort((np.arange(240), -scores)) if i != query][:20]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best
    assert nearest_vectors.nearest(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("cell", [400, 100])
@pytest.mark.parametrize("lengths", ["equal", "lognormal", "one long"])
def test_nearest_vectors_of_unequal_lengths(spark, lengths, cell):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(24_000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if lengths == "lognormal":
        matrix *= rng.lognormal(0, 0.5, (len(matrix), 1))
    elif lengths == "one long":
        matrix[7] *= 100
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(vectors, F.col("vec_id") % 240 == 0, probes=64 * 400 // cell, cell=cell).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(rows["vec_id"]))
    assert hits >= 0.9 * 20 * 100


def test_nearest_vectors_of_several_sizes_and_many_copies(spark, monkeypatch):
    rng = np.random.default_rng(3)
    small, large = rng.normal(size=(60, 4)).tolist(), rng.normal(size=(3, 7)).tolist()
    rows = [(i, small[i % 60] if i < 60 else small[0]) for i in range(900)] + [(1000 + i, v) for i, v in enumerate(large)]
    vectors = spark.createDataFrame(rows + [(20, small[20])], "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest_vectors, "CROWD", 15)
    found = nearest_vectors.nearest(vectors, F.col("vec_id") % 20 == 0).toPandas()
    for query in [i for i, _ in rows if i % 20 == 0]:
        asked = dict(rows)[query]
        scores = {i: float(np.dot(v, asked)) for i, v in rows if i != query and len(v) == len(asked)}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:20]
        assert list(found[found["query_id"] == query].sort_values("rank")["vec_id"]) == best


def test_a_query_meets_a_bounded_number_of_vectors():
    """Even cells hold about as many vectors in a large table as in a small one, and as many are looked into."""
    for vectors in (50_000, 5_000_000, 5_000_000_000):
        band = nearest_vectors.Band.of(0, vectors, 64, 8, 64, 400)
        assert band.probes * vectors / (band.cells / band.tables) < 64 * 400 * 1.5
        matrix = np.random.default_rng(1).normal(size=(50, 64))
        turn = lambda table, level: nearest_vectors.rotated(matrix, table << 8 | level)
        asked, held = band.asked(turn, 50), band.held(turn, 50)
        assert asked.shape == (50, 64) and asked.max() < band.cells
        assert all(set(own) <= set(cells) for own, cells in zip(held, asked))


def test_one_document_of_each_group_stays(spark):
    rows = [(5, ENGLISH, 1), (3, ENGLISH, 2), (3, ENGLISH, 2), (None, ENGLISH, 3), (None, GERMAN, 4), (None, GERMAN, 4), (9, None, 5), (8, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(3, ENGLISH, 2), (8, "", 6), (None, GERMAN, 4)]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_pieces_do_not_depend_on_the_size_of_blocks(monkeypatch):
    texts = [shuffled(f"{ENGLISH} {GERMAN}", i) + "x" * i for i in range(40)] + ["", "  a  b "]
    whole = sentence_pieces.PieceEncoder(default_pieces()).encode(texts)
    monkeypatch.setattr(sentence_pieces, "LETTERS_AT_ONCE", 30)
    assert sentence_pieces.PieceEncoder(default_pieces()).encode(texts) == whole


def test_unknown_letters_become_their_bytes():
    """Letters of one to four bytes among known pieces, made up for the test."""
    encoder, model = sentence_pieces.PieceEncoder(default_pieces()), SentencePieceProcessor(model_file=default_pieces())
    texts = ["a\x07b word", "\u07ca\u07cb", "the \u1f00\ua4d0 house", "\U00010380x \U0001f9ff", "word " * 50 + "\U0010ffff"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert array("I", ids).tolist() == model.encode(text)
        assert encoder.decode(array("I", ids)) == text


def test_pieces_are_found_at_all_their_places():
    points = np.array([*map(ord, "abcabab"), sentence_pieces.END])
    pieces = np.array([[*map(ord, "ab"), 0], [*map(ord, "abc")], [ord("b"), 0, 0], [*map(ord, "cc"), 0]])
    order = sentence_pieces.suffix_array(points, 3)
    ranges = sentence_pieces.occurrence_ranges(points, order, pieces, np.array([2, 3, 1, 2]))
    assert [sorted(order[a:b].tolist()) for a, b in ranges] == [[0, 3, 5], [0], [1, 4, 6], []]


def test_the_longest_pieces_are_used():
    encoder, model = sentence_pieces.PieceEncoder(default_pieces()), SentencePieceProcessor(model_file=default_pieces())
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    longest = sorted(pieces, key=len)[-40:]
    texts = [" ".join(longest).replace("\u2581", " "), *(x.replace("\u2581", " ") for x in longest)]
    assert [array("I", x).tolist() for x in encoder.encode(texts)] == model.encode(texts)

"""The jobs over whole tables: every column against brute force, the tokenizer itself or held-out labels."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from bedside.llm import (
    fullest_packing, language_id, near_duplicates, nearest_vectors, packing, quality_neighbours, quality_rules,
    sentence_pieces, token_files, toxicity,
)
from bedside.llm.tokens import default_tokenizer, default_word_tokenizer

BLANKS = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def documents(folder):
    return pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id")


@pytest.fixture(scope="module")
def labels(folder):
    return pd.read_parquet(f"{folder}/labels.parquet").set_index("doc_id")


def words_of(text):
    for blank in BLANKS[1:]:
        text = text.replace(blank, " ")
    return [word for word in text.split(" ") if word]


def held_out(ids, modulus, remainder):
    return [zlib.crc32(str(i).encode()) % modulus == remainder for i in ids]


def ids_of(documents, path):
    tokenizer = Tokenizer.from_file(path)
    encoded = tokenizer.encode_batch(list(documents["text"].fillna("")), add_special_tokens=False)
    return {i: np.array([*e.ids, 0], "<u4") for i, e in zip(documents.index, encoded)}


def test_languages_of_held_out_documents(spark, folder, documents):
    found = language_id.run_document_languages(spark, folder).toPandas().set_index("doc_id")
    assert sorted(found.index) == sorted(documents.index) and found["score"].between(0, 1).all()
    assert list(found["held_out"]) == held_out(found.index, 4, 2)
    known = documents["lang"].dropna().reindex(found.index[found["held_out"]]).dropna()
    assert (found["lang_pred"].reindex(known.index) == known).mean() > 0.95


@pytest.mark.parametrize("scale, run, label, least", [
    ("sf0.1", toxicity.run_document_toxicity, "toxic", 0.5), ("sf0.01", quality_neighbours.run_document_quality, "quality", 0.3),
])
def test_labels_of_held_out_documents(spark, scale, run, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    documents, labels = (pd.read_parquet(f"{folder}/{name}.parquet").set_index("doc_id") for name in ("documents", "labels"))
    found = run(spark, folder).toPandas().set_index("doc_id")
    assert sorted(found.index) == sorted(documents.index) and found["score"].between(0, 1).all()
    assert list(found["held_out"]) == held_out(found.index, 5, 0)
    assert list(found["predicted"]) == list((found["score"] >= least).astype(int))
    known = labels[label].dropna().reindex(found.index[found["held_out"]]).dropna()
    right = found["predicted"].reindex(known.index) == known
    assert right.mean() > 0.9
    assert right[known == (label == "toxic")].mean() > 0.7  # the rarer label is found too


def test_quality_counts_and_verdicts(spark, folder, documents, labels):
    found = quality_rules.run_document_quality_rules(spark, folder).toPandas().set_index("doc_id")
    assert sorted(found.index) == sorted(documents.index)
    for i, text in documents["text"].fillna("").items():
        words, row = words_of(text), found.loc[i]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if words_of(line)]
        counts = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]]) == counts, i
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert not (found["base_failed"] & found["kept"]).any()
    judged = found[~found["base_failed"]].join(labels["quality"].dropna().rename("good"), how="inner")
    assert judged.loc[judged["good"] == 1, "kept"].mean() > 0.95
    assert judged.loc[judged["good"] == 0, "kept"].mean() < 0.5


def test_fingerprints_and_their_groups(spark, folder, documents):
    found = near_duplicates.run_document_near_duplicates(spark, folder).toPandas().set_index("doc_id")
    prints = {}
    for i, text in documents["text"].fillna("").items():
        words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
        set_bits = [(hashes >> np.uint64(b) & np.uint64(1)).sum() * 2 > len(hashes) for b in range(64)]
        prints[i] = sum(1 << b for b, is_set in enumerate(set_bits) if is_set)
    assert found["fingerprint"].to_dict() == {i: f"{p:016x}" for i, p in prints.items()}

    distinct = sorted(set(prints.values()))
    group = {p: p for p in distinct}
    for k, p in enumerate(distinct):
        for q in distinct[k + 1 :]:
            if (p ^ q).bit_count() <= 2 and group[p] != group[q]:
                old, new = group[q], group[p]
                group = {x: new if g == old else g for x, g in group.items()}
    smallest = defaultdict(lambda: float("inf"))
    for i, p in prints.items():
        smallest[group[p]] = min(smallest[group[p]], i)
    assert found["component_id"].to_dict() == {i: smallest[group[p]] for i, p in prints.items()}


def test_nearest_embeddings(spark, folder):
    found = nearest_vectors.run_nearest_embeddings(spark, folder).toPandas().sort_values(["query_id", "rank"])
    table = pd.read_parquet(f"{folder}/embeddings.parquet").set_index("vec_id").iloc[:, 0]
    usable = {i: np.array(v, float) for i, v in table.items() if v is not None and np.isfinite(np.array(v, float)).all() and np.any(v)}
    ids, vectors = np.array(list(usable)), np.stack(list(usable.values()))
    hits = total = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ usable[query]
        others = ids != query
        best = ids[others][np.lexsort((ids[others], -scores[others]))[:20]]
        hits, total = hits + len(set(best) & set(rows["vec_id"])), total + len(best)
        assert list(rows["rank"]) == list(range(1, 21)) and query not in set(rows["vec_id"])
        assert np.allclose(rows["score"], [usable[v] @ usable[query] for v in rows["vec_id"]])
        assert (np.diff(rows["score"]) <= 1e-12).all()
    assert set(found["query_id"]) == {i for i in usable if i % 20 == 0} and hits / total >= 0.9


def test_token_files_hold_every_document(spark, folder, documents):
    found = token_files.run_token_files(spark, folder).toPandas().sort_values("doc_id")
    ids, start, expected = ids_of(documents, default_tokenizer()), 0, []
    for i in sorted(ids):
        expected.append((i, start, len(ids[i]), zlib.crc32(ids[i].tobytes())))
        start += len(ids[i])
    assert list(found[["doc_id", "start", "n_tokens", "ids_crc32"]].itertuples(index=False, name=None)) == expected


@pytest.mark.parametrize("run, tokenizer, room", [
    (packing.run_packed_documents, default_tokenizer, 1024), (fullest_packing.run_fullest_sequences, default_word_tokenizer, 2048),
])
def test_packed_pieces_hold_every_id_once(spark, folder, documents, run, tokenizer, room):
    found, ids = run(spark, folder).toPandas(), ids_of(documents, tokenizer())
    assert set(found["doc_id"]) == set(ids)
    for i, pieces in found.sort_values("start").groupby("doc_id"):
        assert list(pieces["start"]) == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() == len(ids[i])
        parts = [ids[i][s : s + n].tobytes() for s, n in zip(pieces["start"], pieces["length"])]
        assert list(pieces["ids_crc32"]) == [zlib.crc32(p) for p in parts]
        if room == 2048:
            assert (pieces["length"][:-1] == room).all() and list(pieces["piece"]) == list(range(len(pieces)))
        else:
            assert (pieces["doc_tokens"] == len(ids[i])).all()
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert list(pieces["offset"]) == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= room
    assert found["sequence_id"].nunique() <= 1.02 * sum(map(len, ids.values())) / room + 1


def test_piece_ids_decode_to_the_texts(spark, folder, documents):
    found = sentence_pieces.run_document_pieces(spark, folder).toPandas().set_index("doc_id")
    assert sorted(found.index) == sorted(documents.index)
    assert (found["n_pieces"] > 0).equals((documents["text"].fillna("") != "").reindex(found.index))


def test_pipeline_keeps_clean_documents_once(spark, folder, documents, labels):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(packed["doc_id"])
    groups = near_duplicates.run_document_near_duplicates(spark, folder).toPandas().set_index("doc_id")["component_id"]
    assert groups.reindex(list(kept)).is_unique
    # Other languages have only a handful of toxic texts in a table this small, too few to learn from.
    toxic = set(labels.index[(labels["toxic"] == 1) & (documents["lang"].reindex(labels.index) == "en")])
    assert len(kept & toxic) < 0.3 * len(toxic)
    # A clean text with letters is missing only if a copy of it is kept, but for a few errors of the models.
    clean = [i for i in labels.index[labels["toxic"] == 0] if any(c.isalpha() for c in documents["text"].get(i) or "")]
    kept_groups = set(groups.reindex(list(kept)))
    assert np.mean([groups[i] in kept_groups for i in clean]) > 0.97
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024

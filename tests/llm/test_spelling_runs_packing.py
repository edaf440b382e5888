"""Spelling variants, periodic runs and whole-document packing against brute force.  All texts are made up."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bedside.llm import fullest_packing, periodic_runs, spelling
from bedside.llm.tokens import default_tokenizer, default_word_tokenizer, word_tokenizer

UNUSUAL = [
    "", " ", "a\x1cb c", "Don't stop's  x y", "ΣΑΣ Σας", "é x", "İstanbul I", "a\n\nb\tc \n d", "'tis 12.5% ...,, x_y",
    "<|endoftext|> hi", "한 한", " a  b\x85c", "fooo'll'd ab'd", "\0 a\0b", "x</w> y", "Ġa", "ÀÉ ß²½ª",
]


@pytest.mark.parametrize("path", [default_tokenizer, default_word_tokenizer])
def test_ids_are_those_of_the_tokenizer_for_whole_texts(path):
    tokenizer = Tokenizer.from_file(path())
    tokenizer.encode_special_tokens = True
    wanted = [np.array(x.ids, np.uint32).tobytes() for x in tokenizer.encode_batch(UNUSUAL, add_special_tokens=False)]
    assert word_tokenizer(path()).encode(UNUSUAL) == wanted


def test_white_space_of_any_kind_keeps_the_ids_of_whole_texts():
    texts = ["".join(x) for n in range(1, 6) for x in itertools.product(" \n\tA.", repeat=n)]
    encoder = word_tokenizer(default_tokenizer())
    wanted = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(x.ids, np.uint32).tobytes() for x in wanted]


def test_a_word_is_encoded_once_whatever_marks_and_lines_surround_it():
    encoder = word_tokenizer.__wrapped__(default_tokenizer())
    words, marks = ["alpha", "beta", "gamma"], [",", ".", "!?", "***", ""]
    encoder.encode([f"{a}{m}\n{b}{n} {a}" for a in words for b in words for m in marks for n in marks])
    assert len(encoder._late) <= 2 * len(words) + len(marks) + 1


def test_few_words_are_remembered_however_many_a_task_meets():
    encoder = word_tokenizer.__wrapped__(default_tokenizer())
    encoder.parts_kept = 100
    for i in range(50):
        encoder.encode([" ".join("".join(x) for x in itertools.product(chr(97 + i % 26) * (1 + i // 26), "abcdefghij", "klmno"))])
    assert len(encoder._late) + len(encoder._before) <= 4 * 100


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_are_those_of_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(300)} | {"x" * 200, "x" * 199}
    counts = {word: rng.choice((1, 5, 30, 200, 200)) for word in words}
    rows = [(word, n, "other") for word, n in counts.items()] + [(None, 3, "other"), ("odd", None, "other")]
    table = spark.createDataFrame(rows, "word string, n long, form string")
    found = {row["word"]: row for row in spelling.spelling_variants(table).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        near = [other for other in words if one_edit_apart(word, other)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        assert (found[word]["n_near"], found[word]["form"]) == (len(near), forms[word])
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root


def test_words_of_odd_documents(spark, odd_documents):
    counts = {row["word"]: row["n"] for row in spelling.vocabulary(spelling.words_of(odd_documents), 3, 1).collect()}
    assert counts == {"one": 3, "two": 3, "three": 3, "word": 50_000}
    assert spelling.spelling_variants(spelling.vocabulary(spelling.words_of(odd_documents.limit(0)))).count() == 0


def runs_by_comparison(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            smaller = (all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not any(smaller):
                found.append((start, len(stretch), period))
            start = max(end, start) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_periodic_runs_are_those_of_comparing_all_periods(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(200):
        words = []
        for _ in range(rng.randint(0, 5)):
            passage = [str(rng.randint(0, rng.choice((1, 2, 50)))) for _ in range(rng.randint(1, 30))]
            words += (passage * 8)[: rng.randint(1, 7 * len(passage))]
        texts.append(words)
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    several = 0
    for row in periodic_runs.periodic_runs(rows).collect():
        words = texts[row["doc_id"]]
        runs = runs_by_comparison(words)
        several += len(runs) > 1
        assert [tuple(run) for run in row["runs"]] == runs
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert row["collapsed"] == " ".join(kept)
    assert several > 20


def test_periodic_runs_of_odd_documents(spark, odd_documents):
    found = periodic_runs.periodic_runs(odd_documents).collect()
    assert len(found) == 10
    by_id = {row["doc_id"]: row for row in found}
    assert [tuple(run) for run in by_id[6]["runs"]] == [(0, 50_000, 1)] and by_id[6]["collapsed"] == "word"
    assert by_id[1]["runs"] == [] and by_id[1]["collapsed"] == "" and by_id[7]["collapsed"] == "a b c"


def best_fit(counts, room):
    left = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [x for x in left if x >= length]
            if fitting:
                left.remove(min(fitting))
            left.append((min(fitting) if fitting else room) - length)
    return len(left)


def test_plans_fill_sequences_at_least_as_well_as_best_fit():
    rng = random.Random(2)
    for _ in range(300):
        room = rng.choice((10, 20, 100))
        longest = rng.choice((room // 4, room // 2, room))
        counts = Counter(rng.randint(1, longest) for _ in range(rng.randint(0, 80)))
        plan = fullest_packing.Plan(dict(counts), room)
        lengths = np.array(list(counts.elements()), np.int64)
        numbers = np.array([i for n in counts.values() for i in range(n)], np.int64)
        sequences = defaultdict(list)
        for sequence, offset, length in zip(*(x.tolist() for x in plan.look_up(lengths, numbers)), lengths.tolist()):
            sequences[sequence].append((offset, length))
        for parts in sequences.values():
            parts.sort()
            assert [offset for offset, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
            assert sum(n for _, n in parts) <= room
        assert len(sequences) == plan.sequences <= best_fit(counts, room)


def test_whole_documents_keep_their_ids(spark, odd_documents):
    pieces = fullest_packing.fullest_sequences(odd_documents.repartition(3), default_word_tokenizer()).collect()
    assert Counter(p["doc_id"] for p in pieces) == {1: 1, 2: 1, 3: 1, 4: 2, 5: 1, 6: 25, 7: 1, 8: 1, None: 1}
    (encoded,) = word_tokenizer(default_word_tokenizer()).encode(["word " * 50_000])
    long = sorted((p for p in pieces if p["doc_id"] == 6), key=lambda p: p["piece"])
    assert b"".join(p["ids"] for p in long) == encoded + bytes(4)
    assert [p["length"] for p in long] == [2048] * 24 + [50_001 - 24 * 2048]
    assert fullest_packing.fullest_sequences(odd_documents.limit(0), default_word_tokenizer()).count() == 0

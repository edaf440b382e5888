"""Fast BPE encoding of whole texts: each distinct word is encoded once and remembered."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space in which a cut around a blank or line feed could part what is one token.
SPACE = r"[\s\x{b}\x{1c}-\x{1f}\x{85}\pZ]"
WIDE_GAP = rf"(?:{SPACE}[ \n]|\n{SPACE})(?:{SPACE}|\z)"
WORD_START = re.compile(r"(?<=\S)(?=[ \n\t\r])")
BLANKS = re.compile(r"[ \t-\r]+")
#: Letters that neither compose with others nor change their number in lower case.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Any character for which Python's classes could differ from the tokenizers'.
UNCOMMON = re.compile(rf"[^\t-\r -~{LETTERS}]")
#: Marks that byte-level BPE keeps together, and apart from letters.
MARKS = r"!-&(-/:-@\[-`{-~"
MARKED_WORD = rf"^(?P<word> ?[{LETTERS}]+)(?P<marks>[{MARKS}]+)$"
#: What byte-level BPE does not cut before it joins bytes.
UNCUT = rf"^(?:\n| ?[{LETTERS}]+| ?[{MARKS}]+)$"
#: No UTF-8 text holds this byte.
CUT = b"\xff"
#: How the lower-case tokenizer parts common characters before it joins any.
LOWER_PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[0-9]|[^\s0-9{LETTERS}]+")
#: The letters by which byte-level BPE writes the 256 bytes; those of no visible character come last.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = np.arange(256, dtype="<u4")
BYTE_LETTERS[HIDDEN_BYTES] = 256 + np.arange(len(HIDDEN_BYTES))
#: Letters of the longest words that are remembered by byte-level BPE.
LONGEST_KEPT = 60
#: Bytes of text that are encoded together, unless one text is longer.
TEXT_AT_ONCE = 7_000_000
#: What a remembered word takes besides its own letters and ids.
WORD_BYTES = 150


class WordEncoder:
    """Turns texts into bytes word by word, and remembers the words that keep coming.

    Subclasses say how a text is cut into words and what a word's bytes are.
    """

    #: Bytes of words remembered from before, and as many again of late ones.
    bytes_kept = 25_000_000

    def __init__(self) -> None:
        self._late: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        self._held = 0

    def words(self, text: str) -> list[str]:
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        if self._held > self.bytes_kept:
            self._late, self._before, self._held = {}, self._late, 0
        late, before = self._late, self._before
        split = [self.words(text) for text in texts]
        missing = set().union(*split).difference(late)
        late.update((word, before[word]) for word in missing if word in before)
        new = [word for word in missing if word not in before]
        late.update(zip(new, self.encode_words(new)))
        self._held += sum(map(len, missing)) + sum(map(len, map(late.__getitem__, missing))) + WORD_BYTES * len(missing)
        return [b"".join(map(late.__getitem__, words)) for words in split]


class LowerCaseTokenizer(WordEncoder):
    """Token ids of texts by BPE with word ends, which drops white space and ignores case.

    Ids are the same as the tokenizer file gives for each whole text: unsigned 32-bit integers,
    little-endian on every usual machine.  A text of common characters is parted as the tokenizer does it,
    any other at its white space.
    """

    bytes_kept = 100_000_000

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self._ends = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        """Ids of new words; those of common letters are encoded as one text and told apart by their ends."""
        found = {}
        for part in _parts_of([word for word in words if word.isalpha() and not UNCOMMON.search(word)]):
            (encoded,) = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)
            ids = np.array(encoded.ids, np.uint32)
            ends = ((np.flatnonzero(self._ends[ids]) + 1) * ids.itemsize).tolist()
            data = ids.tobytes()
            found.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends))))
        found |= encoded_apart(self.tokenizer, [word for word in words if word not in found])
        return map(found.__getitem__, words)

    def words(self, text: str) -> list[str]:
        return BLANKS.split(text) if UNCOMMON.search(text) else LOWER_PARTS.findall(text.lower())


class ByteLevelTokenizer:
    """Token ids of texts by byte-level BPE, the same and in the same form as those of each whole text.

    BPE joins neither a word with the white space after it nor letters with marks.  Arrow finds the distinct
    words and marks of many texts at once, so that only these are handled one by one.
    """

    #: Words and marks remembered from before, and as many again of late ones.
    parts_kept = 150_000

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._late: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = pc.split_pattern(self._cut(texts), CUT)
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary.cast(pa.large_string())).take(coded.indices)
        _, ends, data = ids.buffers()
        borders = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist() if texts else []
        view = memoryview(data or b"")
        return [bytes(view[a:b]) for a, b in zip(borders, borders[1:])]

    def _cut(self, texts: list[str]) -> pa.Array:
        """Texts as bytes with a mark at each cut."""
        column = pa.array(texts, pa.large_string())
        cut = pc.replace_substring(column.cast(pa.large_binary()), b" ", CUT + b" ")
        cut = pc.replace_substring(cut, b"\n", CUT + b"\n" + CUT)
        wide = pc.match_substring_regex(column, WIDE_GAP)
        if not pc.any(wide).as_py():
            return cut
        careful = [CUT.join(map(str.encode, WORD_START.split(t))) if w else None for t, w in zip(texts, wide.to_pylist())]
        return pc.coalesce(pa.array(careful, pa.large_binary()), cut)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, put together from those of their letters and marks."""
        pair = pc.extract_regex(words, MARKED_WORD)
        word = pc.if_else(pair.is_valid(), pair.field("word"), words)
        marks = pc.if_else(pair.is_valid(), pair.field("marks"), pa.scalar("", pa.large_string()))
        coded = pa.concat_arrays([word, marks]).dictionary_encode()
        ids = pa.array(self._part_ids(coded.dictionary), pa.large_binary()).take(coded.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def _part_ids(self, distinct: pa.Array) -> list[bytes]:
        if len(self._late) > self.parts_kept:
            self._late, self._before = {}, self._late
        late, before = self._late, self._before
        parts = _strings(distinct)
        found = [late.get(part) or before.get(part) for part in parts]
        new = distinct.filter(pa.array([ids is None for ids in found], pa.bool_()))
        uncut = pc.match_substring_regex(new, UNCUT)
        ids = encoded_apart(self.tokenizer, _strings(new.filter(pc.invert(uncut))))
        ids.update(self._joined(_strings(new.filter(uncut))))
        found = [ids[part] if known is None else known for part, known in zip(parts, found)]
        late.update((part, ids) for part, ids in zip(parts, found) if len(part) <= LONGEST_KEPT)
        return found

    def _joined(self, parts: list[str]) -> Iterable[tuple[str, bytes]]:
        """Parts with their ids, for which the tokenizer only has to join bytes."""
        tokenize = self.tokenizer.model.tokenize
        octets = np.frombuffer("\0".join(parts).encode(), np.uint8)
        spelled = BYTE_LETTERS[octets].tobytes().decode("utf-32-le").split(chr(BYTE_LETTERS[0]))
        return ((part, array("I", [x.id for x in tokenize(y)]).tobytes()) for part, y in zip(parts, spelled))


def encoded_apart(tokenizer: Tokenizer, words: list[str]) -> dict[str, bytes]:
    """Ids of each word as a text of its own."""
    found = {}
    for part in _parts_of(words):
        encoded = tokenizer.encode_batch_fast(part, add_special_tokens=False)
        found.update((word, array("I", x.ids).tobytes()) for word, x in zip(part, encoded))
    return found


def _strings(column: pa.Array) -> list[str]:
    """The same as `to_pylist`, which is far slower for many short strings."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _parts_of(words: list[str], size: int = 4096) -> Iterable[list[str]]:
    return (words[start : start + size] for start in range(0, len(words), size))


def encode_documents(batches: Iterable[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int | None, bytes]]:
    """The id of each row (doc_id, text) with the token ids of its whole text and ``end_id``."""
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        written = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
        borders = [0, *(np.flatnonzero(np.diff(written // TEXT_AT_ONCE)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(borders, borders[1:]):
            part = batch.slice(start, stop - start)
            encoded = word_tokenizer(path).encode([text or "" for text in part.column(1).to_pylist()])
            yield from zip(part.column(0).to_pylist(), (ids + end for ids in encoded))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> ByteLevelTokenizer | LowerCaseTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return (LowerCaseTokenizer if tokenizer.model.end_of_word_suffix else ByteLevelTokenizer)(tokenizer)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_word_tokenizer() -> str:
    """The lower-case BPE file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def default_pieces() -> str:
    """The SentencePiece model in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

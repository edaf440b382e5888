"""Passages of whole texts that repeat themselves over and over, such as loops and filler lines.

A run is a stretch of consecutive words in which words ``period`` apart are the same, at least four
periods and six words long, and as long as it can be.  Runs are found with string synchronising sets:

* At each scale (4, 8, 16, ... words), a word is chosen if the least hash among the windows of that many
  words that begin at it and shortly after belongs to the first or the last of them.  This depends only on
  the words that follow, so every repetition of a passage is chosen at the same places.
* Neighbouring chosen places with the same words after them propose their distance as a period; the
  words themselves are then compared in both directions to find where the run begins and ends.
* Windows that repeat every one to three words take no part, or all of their places would be chosen.
  Those small periods are found by comparing each word with the ones just after it.

The work for a text grows with its length times the number of scales.  Texts are handled in blocks of
bounded size, but each text is handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Periods found by comparing each word with the ones just after it; scales start above them.
SMALL_PERIODS = (1, 2, 3)
FIRST_SCALE = 4
BLOCK_BYTES = 4 << 20
NEVER = np.uint64(2**64 - 1)

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Hashes that look random, computed in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _joined(names: np.ndarray, scale: int) -> np.ndarray:
    """Names of the windows of twice as many words."""
    return _mixed(names[:-scale] * np.uint64(0x9E3779B97F4A7C15) + names[scale:])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def _differences(words: np.ndarray, period: int) -> np.ndarray:
    """Words that differ from the one ``period`` later, and the end of all."""
    return np.append(np.flatnonzero(words[period:] != words[:-period]), len(words) - period)


def _small_runs(words: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    ends = _differences(words, period)
    starts = np.append(0, ends[:-1] + 1)
    long = ends - starts + period >= max(LEAST_WORDS, LEAST_PERIODS * period)
    starts, ends = starts[long], ends[long]
    if period > 1:
        # One word over and over has every period, but only the smallest counts.
        first = words[starts]
        several = np.any([words[starts + i] != first for i in range(1, period)], axis=0)
        starts, ends = starts[several], ends[several]
    return [(start, end + period, period) for start, end in zip(starts.tolist(), ends.tolist())]


def _agreement(words: np.ndarray, period: int) -> np.ndarray:
    """For each word, how many words on from it are the same as the one ``period`` later."""
    ends = _differences(words, period)
    after = np.repeat(ends, np.diff(ends, prepend=-1))
    return after - np.arange(len(after))


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch with this period around the words from ``at`` to ``at + period``.

    A border that equals no word ends the first and the last text, so the search stops there.
    """
    end, step = at + period, 64
    while True:
        differs = words[end : end + step] != words[end - period : end - period + len(words[end : end + step])]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = end + step, step * 2
    start, step = at, 64
    while True:
        low = max(0, start - step)
        differs = (words[low:start] != words[low + period : start + period])[::-1]
        if differs.any():
            return start - int(differs.argmax()), end
        start, step = low, step * 2


def find_runs(texts: list[np.ndarray]) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) in texts that are given as word numbers, the longest text first.

    Starts and ends count the words of all texts, with one border before each text.
    """
    sizes = np.array([len(text) for text in texts])
    firsts = np.cumsum(sizes + 1) - sizes
    words = np.full(int(sizes.sum()) + len(texts) + 1, -1, np.int64)
    borders = np.append(firsts - 1, len(words) - 1)
    words[borders] = -1 - np.arange(len(borders))
    for first, text in zip(firsts.tolist(), texts):
        words[first : first + len(text)] = text

    runs = {run for period in SMALL_PERIODS if len(words) > period for run in _small_runs(words, period)}
    agreement = {period: _agreement(words, period) for period in SMALL_PERIODS if len(words) > period}
    names, scale = _mixed(words.view(np.uint64).copy()), 1
    while True:
        # Only texts that can hold a run of this scale go on; they come first.
        texts_left = int(np.searchsorted(-sizes, -LEAST_PERIODS * scale, side="right"))
        if not texts_left:
            return sorted(runs)
        size = int(borders[texts_left]) + 1
        names = names[: size - scale + 1]
        context = _joined(names, scale)
        if scale >= FIRST_SCALE:
            order = names.copy()
            for period in SMALL_PERIODS:
                if 3 * period <= scale:
                    order[agreement[period][: len(order)] >= scale - period] = NEVER
            least = _least(order, scale + 1)
            chosen = np.flatnonzero(((least == order[:-scale]) | (least == order[scale:])) & (least != NEVER))
            by_context = chosen[np.argsort(context[chosen], kind="stable")]
            gaps = np.diff(by_context)
            alike = context[by_context[1:]] == context[by_context[:-1]]
            found = np.flatnonzero(alike & (gaps >= scale) & (gaps < 2 * scale))
            known = (0, 0, 0)
            for period, at in sorted(zip(gaps[found].tolist(), by_context[found].tolist())):
                if period == known[2] and at < known[1] - period:
                    continue
                known = (*_stretch(words, at, period), period)
                if known[1] - known[0] >= LEAST_PERIODS * period:
                    runs.add(known)
        names, scale = context, 2 * scale


def _described(doc_ids: list, texts: list[bytes | None]) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {}
    split = [(text or b"").split() for text in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    coded = [np.array([numbers.setdefault(w, len(numbers)) for w in split[i]], np.int64) for i in order]
    runs = find_runs(coded)
    found: list[list[dict]] = [[] for _ in split]
    dropped: dict[int, np.ndarray] = {}
    firsts = np.cumsum([len(text) + 1 for text in coded]) - [len(text) for text in coded]
    places = np.searchsorted(firsts, [start for start, _, _ in runs], side="right") - 1
    for place, (start, end, period) in zip(places.tolist(), runs):
        i, before = order[place], int(firsts[place])
        found[i].append({"start": start - before, "length": end - start, "period": period})
        kept = dropped.setdefault(i, np.ones(len(split[i]), bool))
        kept[start - before + period : end - before] = False
    collapsed = [b" ".join(compress(words, dropped[i]) if i in dropped else words) for i, words in enumerate(split)]
    columns = [pa.array(doc_ids, pa.int64()), pa.array(found, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, runs, collapsed) for every row of ``documents`` (doc_id, text).

    Words are parted by ASCII white space and numbered from 0.  ``runs`` holds start, length and period of
    every run, by start and then period.  ``collapsed`` is the text's words, joined by single blanks, without
    those that only repeat: a run keeps its first period.  A null, empty or blank text has no runs and an
    empty ``collapsed``.  Repeated rows and null ids are described each, other columns play no part, and an
    empty table gives an empty result.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1] or b"")
                if held > BLOCK_BYTES:
                    yield _described(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield _described(ids, texts)

    return documents.select("doc_id", "text").mapInArrow(describe, RUNS_SCHEMA)

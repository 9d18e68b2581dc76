"""Periodic runs of words inside each text: stretches that say the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.llm.words import Texts, mix, slices

#: A difference cover: for any two places, some step below SPAN leads from both to places whose remainders by SPAN are in COVER.
SPAN, COVER = 13, (0, 1, 3, 9)
#: For each difference of two places by SPAN, the remainder that the first one steps to.
MEETING = np.array([next(c for c in COVER if (c + d) % SPAN in COVER) for d in range(SPAN)])
#: Pairs of places looked at together.
AT_ONCE = 1 << 21


class CommonPrefixes:
    """How many letters agree from any two places on.

    Only the suffixes at covered places are sorted, by blocks of SPAN letters.
    Two places are compared letter by letter up to the nearest covered ones;
    from there a range minimum over the sorted suffixes tells the number of
    equal blocks, and a last look at single letters ends the count.
    """

    def __init__(self, letters: np.ndarray) -> None:
        self.size = len(letters)
        # Unique letters behind the end stop every comparison there.
        self.letters = np.concatenate([letters, mix(np.arange(2 * SPAN, dtype=np.uint64), 31)])

    def _agree(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        count = np.zeros(len(one), np.int64)
        live, step = np.flatnonzero(most > 0), 0
        while len(live):
            live = live[self.letters[one[live] + step] == self.letters[other[live] + step]]
            step += 1
            count[live] = step
            live = live[most[live] > step]
        return count

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index and rank of each covered suffix, and range minima of the neighbours' equal blocks."""
        places = np.flatnonzero(np.isin(np.arange(self.size + SPAN) % SPAN, COVER))
        index = np.zeros(self.size + SPAN, np.int32)
        index[places] = np.arange(len(places))
        names = np.zeros(len(places), np.uint64)
        for k in range(SPAN):
            names = mix(names ^ self.letters[places + k], 32)
        n = len(places)
        at = np.arange(n)
        order = np.argsort(names)
        new = np.r_[True, names[order][1:] != names[order][:-1]]
        rank = np.empty(n, np.int32)
        rank[order] = np.maximum.accumulate(np.where(new, at, 0))
        levels, reach = [rank], len(COVER)  # the next block of the suffix at index i starts at i + len(COVER)
        tied = at
        while len(tied := tied[np.bincount(rank, minlength=n)[rank[tied]] > 1]):
            after = tied + reach
            after = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
            order = np.lexsort((after, rank[tied]))
            tied, after = tied[order], after[order]
            group = rank[tied]
            opens = np.r_[True, group[1:] != group[:-1]]
            parts = opens | np.r_[True, after[1:] != after[:-1]]
            rank = rank.copy()
            rank[tied] = group + np.maximum.accumulate(np.where(parts, at[:len(tied)], 0)) - np.maximum.accumulate(np.where(opens, at[:len(tied)], 0))
            levels.append(rank)
            reach *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = at
        least = np.zeros(n, np.int32)
        same = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
        one, other = suffixes[same], suffixes[same + 1]
        for level in range(len(levels) - 1, -1, -1):
            equal = levels[level][np.minimum(one, n - 1)] == levels[level][np.minimum(other, n - 1)]
            equal &= (one < n) & (other < n)
            least[same + 1] += equal * np.int32(1 << level)
            step = equal * (len(COVER) << level)
            one, other = one + step, other + step
        minima = [least]
        while 2 << (len(minima) - 1) <= n:
            last, half = minima[-1], 1 << (len(minima) - 1)
            minima.append(np.append(np.minimum(last[:-half], last[half:]), last[-half:]))
        return index, rank, np.array(minima)

    def of(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The number of equal letters from each place in ``one`` and its partner in ``other`` on."""
        ahead = (MEETING[(other - one) % SPAN] - one) % SPAN
        count = self._agree(one, other, ahead)
        live = np.flatnonzero(count == ahead)
        live = live[self.letters[one[live] + ahead[live]] == self.letters[other[live] + ahead[live]]]
        if len(live):
            index, rank, minima = self._sorted
            a, b = rank[index[one[live] + ahead[live]]], rank[index[other[live] + ahead[live]]]
            low, high = np.minimum(a, b).astype(np.int64) + 1, np.maximum(a, b).astype(np.int64)
            level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
            blocks = np.minimum(minima[level, low], minima[level, high - (1 << level) + 1])
            count[live] += blocks.astype(np.int64) * SPAN
            count[live] += self._agree(one[live] + count[live], other[live] + count[live], np.full(len(live), SPAN))
        return count


def _grid(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every text and period p, the places 0, p, 2p and so on that have a partner p words on: (text, place, period)."""
    halves = counts // 2
    text = np.repeat(np.arange(len(counts)), halves)
    period = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    points = (counts[text] - 1) // period
    total = np.cumsum(points)
    begin = 0
    while begin < len(text):
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + AT_ONCE, "right")))
        part = points[begin:end]
        step = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
        p = np.repeat(period[begin:end], part)
        yield np.repeat(text[begin:end], part), step * p, p
        begin = end


def maximal_runs(words: np.ndarray, firsts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of all texts, by start and period.

    A run of period p and at least 2p words holds one of the places 0, p, 2p
    and so on together with the place p words on.  The words that agree ahead
    of and behind such a pair give the whole run.
    """
    counts = np.diff(firsts)
    letters = mix(words ^ mix(np.repeat(np.arange(len(counts), dtype=np.uint64), counts), 33))
    ahead_of, behind = CommonPrefixes(letters), CommonPrefixes(letters[::-1])
    found = [np.zeros((0, 3), np.int64)]
    for text, place, period in _grid(counts):
        one = place + firsts[text]
        near = letters[one] == letters[one + period]
        one, period = one[near], period[near]
        ahead = ahead_of.of(one, one + period)
        back = behind.of(len(letters) - one - period, len(letters) - one)
        whole = (ahead + back >= period) & (ahead + back + period >= shortest)
        runs = np.stack([one - back, one + period + ahead, period], axis=1)[whole]
        # The places of one period come in order, so a run that holds several of them is found several times in a row.
        found.append(runs[np.r_[True, (runs[1:] != runs[:-1]).any(axis=1)][:len(runs)]])
    start, end, period = np.concatenate(found).T
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A run is also found with multiples of its period; the smallest comes first.
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined_words(texts: Texts, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """Each text's kept words with one blank between them."""
    lengths = (ends - starts + 1)[kept]
    stops = np.cumsum(lengths)
    data = np.append(texts.data, np.uint8(0x20))[
        np.repeat(starts[kept] - stops + lengths, lengths) + np.arange(stops[-1] if len(stops) else 0)]
    data[stops - 1] = 0x20
    bounds = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(kept)])[firsts]]
    return [data[a:max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find every periodic run of words in each whole text, and the text without the repeats.

    A run is a stretch of at least ``shortest`` words that holds its smallest
    period twice or more and cannot be extended.  Returns doc_id, runs (start
    as a word number from 0, length and period in words, by start and period)
    and collapsed (the words that no run repeats, one blank between them; each
    run keeps its first period).

    Null, empty and blank texts have no runs and collapse to an empty text.
    Repeated rows are searched each, a null doc_id stays null, and other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, texts in slices(batch.column(1)):
                starts, ends, firsts = texts.words()
                start, end, period = maximal_runs(texts.hashes(starts, ends), firsts, shortest)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                collapsed = _joined_words(texts, starts, ends, np.cumsum(change)[:-1] == 0, firsts)
                owner = np.searchsorted(firsts, start, "right") - 1
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(x) for x in (start - firsts[owner], end - start, period)],
                                               ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, stop - begin), runs, pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per text: the number of its runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.col2")).alias("start"),
                    F.col("_longest.length").alias("length"), (-F.col("_longest.col3")).alias("period"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .withColumn("exponent_milli", F.expr("1000 * length div period")))

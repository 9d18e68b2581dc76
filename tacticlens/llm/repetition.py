"""Repeated passages inside each text, by suffix arrays over its words, and the rules built on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tacticlens.llm.words import Texts, mix, slices

#: Shortest repeated run, in words, that counts.
WINDOW = 5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def longest_repeats(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from it on that also starts elsewhere in its text.

    Suffixes are sorted by prefix doubling, all texts at once: a suffix leaves
    the work as soon as it is unique.  The common prefix of neighbours in the
    suffix array then follows from the ranks kept at each doubling.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    counts = np.diff(firsts)
    end = np.repeat(firsts[1:], counts) - firsts[0]
    letters = mix(words ^ mix(np.repeat(np.arange(len(counts), dtype=np.uint64), counts), 21))

    def starts_of(key: np.ndarray) -> np.ndarray:
        new = np.r_[True, key[1:] != key[:-1]]
        return np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))

    narrow = np.int32 if n < 1 << 31 else np.int64
    order = np.argsort(letters)
    rank = np.empty(n, np.int64)
    rank[order] = starts_of(letters[order])
    ranks = [rank.astype(narrow)]
    active = np.arange(n)
    reach = 1
    while True:
        size = np.bincount(rank, minlength=n)
        active = active[size[rank[active]] > 1]
        if not len(active):
            break
        after = active + reach
        following = np.where(after < end[active], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.lexsort((following, rank[active])) if n >= 1 << 31 else np.argsort(rank[active] * (n + 1) + following)
        active, following = active[order], following[order]
        group = starts_of(rank[active])
        part = starts_of(rank[active] * (n + 1) + following)
        rank = rank.copy()
        rank[active] += part - group
        ranks.append(rank.astype(narrow))
        reach *= 2

    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    same = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    one, other = suffixes[same], suffixes[same + 1]
    common = np.zeros(len(same), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = one + common, other + common
        inside = (a < end[one]) & (b < end[other])
        equal = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        common += equal * (1 << level)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, one, common)
    np.maximum.at(longest, other, common)
    return longest


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeated_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    starts, ends = texts.runs(texts.data != 0x0A)
    full = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    _, first = np.unique(mix(texts.hashes(starts, ends) ^ mix(owner.astype(np.uint64), 22)), return_index=True)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))


def _measures(texts: Texts) -> dict[str, np.ndarray]:
    starts, ends, firsts = texts.words()
    repeats = longest_repeats(texts.hashes(starts, ends), firsts)
    long = np.flatnonzero(repeats >= WINDOW)
    change = np.zeros(len(repeats) + 1, np.int64)
    np.add.at(change, long, 1)
    np.add.at(change, long + repeats[long], -1)
    covered = np.cumsum(change)[:-1] > 0
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.searchsorted(firsts, long, "right") - 1, repeats[long])
    opens, closes = Texts(covered, firsts).runs(covered)
    owner = np.searchsorted(firsts, opens, "right") - 1
    in_word = np.zeros(len(texts.data) + 1, np.int64)
    in_word[starts] += 1
    in_word[ends] -= 1
    is_char = (texts.data & 0xC0) != 0x80
    return {
        "n_words": np.diff(firsts),
        "word_chars": _per_text(is_char & (np.cumsum(in_word)[:-1] > 0), texts.offsets),
        "n_symbols": _per_text(_SYMBOLS[texts.data], texts.offsets),
        "n_dup_lines": _repeated_lines(texts, starts),
        "n_repeat_words": _per_text(covered, firsts),
        "longest_repeat": longest,
        "span_counts": np.bincount(owner, minlength=len(texts)),
        "span_starts": opens - firsts[owner],
        "span_words": closes - opens,
    }


def repeated_passages(docs: DataFrame, carried: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Measure each text's words, symbols, repeated lines and repeated passages.

    A passage is a run of at least five words found twice or more in the same
    text, the column ``text``.  Returns the ``carried`` columns, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (words inside such passages), longest_repeat (words of the
    longest one) and repeated_spans (the passages' union as first word and
    number of words).  Null, empty and blank texts measure zero.  Repeated
    rows are measured each; other columns are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in slices(batch.column(text)):
                found = _measures(texts)
                spans = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(found["span_counts"])]).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(found["span_starts"]), pa.array(found["span_words"])],
                                               ["first_word", "words"]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, end - start) for c in carried),
                     *(pa.array(found[c].astype(np.int64)) for c in counts), spans],
                    [*carried, *counts, "repeated_spans"])

    schema = docs.select(*carried).schema
    for name in counts:
        schema = schema.add(name, "long")
    schema = schema.add("repeated_spans", ArrayType(StructType().add("first_word", "long").add("words", "long")))
    return docs.select(*dict.fromkeys((*carried, text))).mapInArrow(run, schema)


def quality_verdicts(docs: DataFrame, carried: tuple[str, ...] = ("doc_id",), min_words: int = 10, max_repeated_percent: int = 20,
                     max_longest_repeat: int = 100, text: str = "text") -> DataFrame:
    """Judge each text by its length and its repeated passages.

    ``base_failed`` marks texts that are too short or whose repeated passages
    cover more than ``max_repeated_percent`` of their words; ``kept`` also asks
    that no single repeat be longer than ``max_longest_repeat`` words.
    """
    measured = repeated_passages(docs, carried, text)
    return (measured
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= max_longest_repeat)))

"""Encode texts with a byte-level BPE by cutting them where no token can lie across, and decode them again."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tacticlens.llm.words import Texts, slices

#: What the splitting pattern takes as a whole, although no token may hold it.
CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
#: Fragments whose tokens a task remembers before it starts anew, and the longest one it keeps.
REMEMBERED, LONGEST = 1_000_000, 64
#: Fragments that are encoded as one text.
TOGETHER = 100
# Tasks already use all cores; threads of the library would only cost memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_BYTES = np.arange(256)
_ASCII = _BYTES < 0x80
_SOLID = _ASCII & ~np.isin(_BYTES, [*range(0x09, 0x0E), *range(0x1C, 0x21)])
_INNER = (_BYTES & 0xC0) == 0x80
_ALNUM = np.isin(_BYTES, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def default_tokenizer() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``values[start:start + length]`` end to end."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class FragmentEncoder:
    """A byte-level BPE that encodes each distinct fragment of the texts once.

    A pair of bytes that no token holds side by side marks a certain cut: no
    token lies across it, so what stands left and right of it is encoded on its
    own.  Cuts keep away from places where the pattern that splits texts into
    words looks at its surroundings: behind blanks, inside contractions, and
    before an apostrophe that follows a sign.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A byte-level vocabulary spells printable bytes as themselves and the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        spelled = {chr(b): b for b in printable}
        spelled |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {i: added.get(i) or bytes(spelled[c] for c in t) for t, i in self.tokenizer.get_vocab().items()}
        tokens = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.joined = np.zeros((256, 256), bool)
        for whole in (*tokens, *(c.encode() for c in CONTRACTIONS)):
            self.joined[list(whole[:-1]), list(whole[1:])] = True
        self._forget()

    def _forget(self) -> None:
        """Start with no fragment known: their hashes in order, the place and number of each one's ids, and all ids."""
        self.known = np.zeros(0, np.uint64)
        self.places, self.counts = np.zeros((2, 0), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def cuts(self, texts: Texts) -> np.ndarray:
        """Where fragments start: at each text, and between two bytes that no token holds."""
        data = texts.data
        start = np.zeros(len(data), bool)
        left, right = data[:-1], data[1:]
        solid = _SOLID[left]
        # Letters of two bytes from U+00C0 on are no blanks either.
        solid[1:] |= _INNER[left[1:]] & (left[:-1] >= 0xC3) & (left[:-1] < 0xE0)
        start[1:] = ~self.joined[left, right] & solid & ~_INNER[right] & ((right != 0x27) | _ALNUM[left])
        start[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        return np.flatnonzero(start)

    def _encoded(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts between ``bounds`` end to end, and where each text's ids start."""
        found, starts = array("I"), [0]
        for first in range(0, len(bounds) - 1, 1000):
            texts = [data[a:b].tobytes().decode() for a, b in pairwise(bounds[first:first + 1001].tolist())]
            for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                found.extend(encoding.ids)
                starts.append(len(found))
        return np.array(found, np.uint32), np.array(starts, np.int64)

    def _fragment_ids(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some fragments end to end, and how many each has.

        Neighbours that meet at a certain cut are encoded as one text, which
        gives the same ids in less time.
        """
        joined, places = _gather(data, starts, lengths), np.cumsum(lengths) - lengths
        apart = np.ones(len(joined), bool)
        apart[self.cuts(Texts(joined, np.array([0, len(joined)])))] = False
        apart = apart[places]
        apart[::TOGETHER] = True
        ids, _ = self._encoded(joined, np.append(places[apart], len(joined)))
        sizes = self.token_lengths[ids]
        return ids, np.diff(np.searchsorted(np.cumsum(sizes) - sizes, np.append(places, len(joined))))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's ids start."""
        starts = self.cuts(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        sizes = np.diff(starts, append=len(texts.data))
        codes, firsts, which = np.unique(texts.hashes(starts, starts + sizes), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, codes)
        new = np.ones(len(codes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != codes[inside]
        places, counts = np.zeros((2, len(codes)), np.int64)
        places[~new], counts[~new] = self.places[at[~new]], self.counts[at[~new]]
        ids = self.ids
        if new.any():
            # Long fragments come last, so that the ids to remember stand together.
            long = sizes[firsts] > LONGEST
            short = np.flatnonzero(new & ~long)
            order = np.concatenate([short, np.flatnonzero(new & long)])
            found, counts[order] = self._fragment_ids(texts.data, starts[firsts[order]], sizes[firsts[order]])
            places[order] = len(ids) + np.cumsum(counts[order]) - counts[order]
            ids = np.concatenate([ids, found])
            self.ids = ids[:len(self.ids) + counts[short].sum()]
            self.known, self.places, self.counts = (
                np.insert(old, at[short], more[short]) for old, more in ((self.known, codes), (self.places, places), (self.counts, counts)))
        all_ids = _gather(ids, places[which], counts[which])
        before = np.concatenate([[0], np.cumsum(counts[which])])
        bounds = before[np.searchsorted(starts, texts.offsets)]
        # Fragments are told apart by 64-bit hashes; if two ever share one, the bytes show it.
        spelled = _gather(self.token_bytes, self.token_starts[all_ids], self.token_lengths[all_ids])
        return (all_ids, bounds) if np.array_equal(spelled, texts.data) else self._encoded(texts.data, texts.offsets)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; unknown ids give nothing, broken characters U+FFFD."""
        ids = ids[ids < len(self.token_lengths)]
        return _gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes().decode(errors="replace")


@cache
def fragment_encoder(path: str) -> FragmentEncoder:
    """The encoder of a tokenizer file; a worker process loads it once."""
    return FragmentEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """Every whole text as token ids: doc_id, n_tokens, and ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the JSON file of a byte-level BPE (see ``default_tokenizer``).  The ids are those that the tokenizers library gives for the
    whole text without adding special tokens; a special token's own string in a
    text gets that token's id.  Null and empty texts have no ids.  Repeated
    rows are encoded each, a null doc_id stays null, other columns are ignored.
    ``decoded`` adds the text that the ids spell, as ``decode_documents`` does.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(path)
        for batch in batches:
            for start, end, texts in slices(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                ids = ids.astype("<u4")
                parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [batch.column(0).slice(start, end - start), pa.array(np.diff(bounds), pa.int64()),
                           pa.array([p.tobytes() for p in parts], pa.binary())]
                if decoded:
                    columns.append(pa.array([encoder.decode(p) for p in parts], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_tokens", "ids", *["text"] * decoded]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the text that its ids spell; null ids spell an empty text."""
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(path)
        for batch in batches:
            texts = [encoder.decode(np.frombuffer(ids.as_buffer() or b"", "<u4")) for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")

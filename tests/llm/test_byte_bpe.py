import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tacticlens.llm.byte_bpe import FragmentEncoder, decode_documents, default_tokenizer, encode_documents
from tacticlens.llm.words import slices
from tests.llm.samples import odd_documents

#: Made up: where the splitting pattern looks around, special tokens, and characters of every length.
PARTS = ["'", " ", "  ", "\n", "\t", "s", "re", "ll", "Q", "z", "é", " ", "　", "\x1c", "\x85", "99", "!", "<|endoftext|>",
         "<|", "|>", "中", "𝄞", "'s", "don't", "\r\n", ".", "\x00", "́", "٣"]


def test_ids_equal_the_librarys(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(5000)]
    texts += [" " * 2_000_000 + "x", "a" * 300_000, "!" * 100_000, None, ""]
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encode_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    wanted = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [i for i, w in enumerate(wanted) if found[i] != w.ids] == []


def test_fragments_are_encoded_many_at_a_time_and_only_once():
    encoder, given = FragmentEncoder(default_tokenizer()), []
    tokenizer = encoder.tokenizer

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    # Made-up words: every number from 0 to 29,999 in letters.
    words = ["".join(chr(97 + int(d)) for d in str(n)) for n in range(30_000)]
    (_, _, texts), = slices(pa.array([" ".join(words), None, "\n".join(reversed(words))]))
    ids, bounds = encoder.encode(texts)
    assert 0 < len(given) < 6000
    given.clear()
    again, _ = encoder.encode(texts)
    assert given == [] and np.array_equal(again, ids)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in (" ".join(words), "", "\n".join(reversed(words)))]


def test_decoding_gives_the_texts_back(spark):
    docs = odd_documents(spark)
    back = decode_documents(encode_documents(docs))
    assert sorted((r.doc_id or 0, r.text) for r in back.collect()) == sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
    at_once = encode_documents(docs, decoded=True)
    assert sorted((r.doc_id or 0, r.text) for r in at_once.collect()) == sorted((r.doc_id or 0, r.text) for r in back.collect())
    assert encode_documents(odd_documents(spark, empty=True)).count() == 0


def test_unknown_and_broken_ids(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = [*tokenizer.encode("中").ids[:1], 60_000, *tokenizer.encode(" fine").ids]
    rows = spark.createDataFrame([(1, 3, np.array(ids, "<u4").tobytes()), (2, 0, None)], "doc_id long, n_tokens long, ids binary")
    assert [r.text for r in decode_documents(rows).orderBy("doc_id").collect()] == [
        tokenizer.decode([i for i in ids if i < 60_000], skip_special_tokens=False), ""]

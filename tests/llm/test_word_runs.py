import random

from tacticlens.llm.word_runs import periodic_runs, run_digests
from tests.llm.samples import odd_documents


def plain_runs(words, shortest=12):
    """Every period's stretches of words that equal the word a period on, by a plain scan."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(2 * period, shortest) and i > start:
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_a_plain_scan(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(600):
        words = [f"w{rng.randrange(rng.choice([2, 3, 40]))}" for _ in range(rng.choice([0, 1, 11, 12, 60, 150]))]
        if words and rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randrange(1, 30)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words[:start + period])] + [
                words[start + (i - start) % period] for i in range(start + period, len(words))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    rows = periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts) and sum(bool(r.runs) for r in rows) > 50
    for r in rows:
        words = texts[r.doc_id].split()
        wanted = sorted(plain_runs(words), key=lambda x: (x[0], x[2]))
        assert [tuple(x) for x in r.runs] == wanted
        assert r.collapsed == plain_collapse(words, wanted)


def test_odd_rows_and_the_longest_run(spark):
    docs = odd_documents(spark)
    assert periodic_runs(docs).count() == docs.count()
    assert periodic_runs(odd_documents(spark, empty=True)).count() == 0
    texts = [("a b " * 10 + "x " + "c " * 20).strip(), None, "one two"]  # two runs of 20 words
    first, *rest = run_digests(periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 20, 2, 10_000)
    assert all((r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (0, None, None, None, None) for r in rest)


def test_one_word_half_a_million_times(spark):
    found = periodic_runs(spark.createDataFrame([(1, "again " * 500_000)], "doc_id long, text string")).first()
    assert [tuple(r) for r in found.runs] == [(0, 500_000, 1)] and found.collapsed == "again"

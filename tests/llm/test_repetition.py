import random
import re
from collections import Counter

from tacticlens.llm.repetition import quality_verdicts
from tests.llm.samples import odd_documents


def measured(text):
    """Count every window and line."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_equals_counting_windows(spark):
    rng = random.Random(2)
    rows = [" ".join(rng.choice(["a", "b", "c#", "ü", "\n", "  "]) for _ in range(rng.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string").unionByName(
        odd_documents(spark).select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = sorted(tuple(r[c] for c in counts) for r in quality_verdicts(docs).collect())
    assert found == sorted(measured(r.text) for r in docs.collect())


def test_long_repeats_fail_even_in_long_texts(spark):
    passage = " ".join(f"p{i}" for i in range(150))
    other = lambda a: " ".join(f"q{i}" for i in range(a, a + 1000))
    rows = [(1, f"{passage} {other(0)} {passage} {other(2000)}"), (2, f"{passage} {other(0)}")]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].longest_repeat == 150 and not found[1].base_failed and not found[1].kept and found[2].kept
    assert [tuple(s) for s in found[1].repeated_spans] == [(0, 150), (1150, 150)]


def test_whole_rows_are_carried(spark):
    from pyspark.sql import functions as F
    docs = odd_documents(spark)
    rows = quality_verdicts(docs.select(F.struct("*").alias("row"), "text"), carried=("row",)).select("row.*")
    assert rows.columns == docs.columns and rows.exceptAll(docs).count() == 0 and rows.count() == docs.count()
    assert quality_verdicts(odd_documents(spark, empty=True)).count() == 0

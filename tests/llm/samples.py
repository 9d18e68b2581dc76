"""Small tables that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, kept boolean, copies string, id long, size string"


def odd_documents(spark, empty=False):
    """Nulls in every column, empty and very long texts, repeated rows, and extra columns named like results."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = prose(60)
    rows = [(1, base), (2, base), (3, base + " one more"), (4, base.upper()), (5, None), (6, ""), (7, " \n\t "), (8, "one"),
            (9, "one two"), (10, prose(40_000)), (11, "x" * 300_000), (12, prose(30) + "\n" + prose(30)), (12, prose(20)),
            (None, base), (13, "grün 𝄞 " * 12), (14, base), (14, base)]
    full = [(i, t, None if i == 3 else "en", None if i == 4 else "src1", 1, None, "x", 5, None) for i, t in rows]
    return spark.createDataFrame([] if empty else full, SCHEMA)

import itertools
import random
import re

import pytest

from tacticlens.llm.near_dedup import near_duplicates
from tests.llm.samples import odd_documents


def expected(rows, size):
    """Compare all pairs."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_equals_comparing_all_pairs(spark, size):
    rng = random.Random(size)
    rows = [(0, None), (1, ""), (2, "a"), (3, "A"), (4, "a b c")]
    for _ in range(12):
        words = [f"v{rng.randrange(500)}" for _ in range(rng.choice([8, 40, 200]))]
        for _ in range(rng.choice([1, 2, 9])):
            for _ in range(rng.choice([0, 1, 3])):
                words[rng.randrange(len(words))] = f"v{rng.randrange(500)}"
            rows.append((len(rows), " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows, size)


def test_odd_rows(spark):
    found = near_duplicates(odd_documents(spark)).collect()
    assert len(found) == 17
    group = {r.doc_id: r.component_id for r in found}
    assert [group[i] for i in (1, 2, 3, 4, 14)] == [1] * 5
    assert all(group[i] == i for i in range(5, 12))
    assert near_duplicates(odd_documents(spark, empty=True)).count() == 0


def test_two_texts_under_one_id_join_their_groups(spark):
    rng = random.Random(9)
    one, other = (" ".join(f"{p}{rng.randrange(500)}" for _ in range(60)) for p in "ab")
    rows = [(5, one), (5, other), (3, one + " more"), (8, other + " more"), (9, "apart")]
    found = {(r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(3, 3), (5, 3), (8, 3), (9, 9)}

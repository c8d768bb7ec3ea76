import random
from collections import Counter, defaultdict

from keyfold.llm import near_duplicates


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def _groups(texts, size):
    """The smallest id reachable over links, found by comparing all documents that share a shingle."""
    sets = {d: _shingles(t, size) for d, t in texts.items()}
    holders = defaultdict(list)
    for d, own in sets.items():
        for s in own:
            holders[s].append(d)
    lowest = {d: d for d in texts}

    def root(d):
        while lowest[d] != d:
            d = lowest[d]
        return d

    for d, own in sets.items():
        for e, shared in Counter(e for s in own for e in holders[s] if e < d).items():
            if 100 * shared >= 80 * (len(own) + len(sets[e]) - shared):
                a, b = sorted((root(d), root(e)))
                lowest[b] = a
    return {d: (len(sets[d]), root(d)) for d in texts}


def test_groups_equal_those_of_all_pairs(documents, texts):
    for size in (4, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_groups(documents, size).collect()}
        assert found == _groups(texts, size)


def test_chain_of_gradual_changes_is_one_group(spark):
    words = [f"w{i}" for i in range(400)]
    rows = []
    for step in range(60):
        words[step * 6 % 400] = f"new{step}"
        rows.append((step, " ".join(words)))
    found = near_duplicates.find_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_one_of_each_group_stays_with_its_columns(documents, texts, empty):
    kept = near_duplicates.keep_one_of_each_group(documents)
    assert sorted(kept.columns) == sorted(documents.columns)
    assert {r.doc_id for r in kept.collect()} == {g for _, g in _groups(texts, 5).values()}
    assert near_duplicates.keep_one_of_each_group(empty).count() == 0


def test_large_groups_of_near_copies_equal_those_of_all_pairs(spark, monkeypatch):
    """Copies made up for the test: some changed too much for the original, but like one another; and bits of it."""
    monkeypatch.setattr(near_duplicates, "PAIRS", 0)
    rng = random.Random(7)
    first, second = ([f"{x}{i}" for i in range(100)] for x in "pq")
    texts = {}
    for k in range(240):
        words = list(rng.choice([first, first, second]))
        for place in rng.sample(range(0, 100, 7), rng.choice([0, 1, 2, 3, 4, 5, 6])):
            words[place] = rng.choice(["", f"new{k}", f"often{place}"])
        texts[k] = " ".join(words[: rng.choice([100, 100, 90, 80])])
    found = near_duplicates.find_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(texts, 4)
    assert len({g for _, g in _groups(texts, 4).values()}) > 10


def test_steps_do_not_grow_with_a_group_of_loosely_similar_texts(spark, monkeypatch):
    """Texts made up for the test: one text with many common changes, so that few of its copies are near any other."""
    monkeypatch.setattr(near_duplicates, "MEMBERS", 30)
    cut, steps = near_duplicates.cut_lineage, []
    monkeypatch.setattr(near_duplicates, "cut_lineage", lambda df: steps.append(1) or cut(df))
    rng = random.Random(3)
    counts = []
    for size in (40, 160):
        texts = {}
        for k in range(size):
            words = [f"p{i}" for i in range(100)]
            for place in rng.sample(range(0, 100, 7), 7):
                words[place] = rng.choice(["", f"often{place}"])
            texts[k] = " ".join(words)
        steps.clear()
        found = near_duplicates.find_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(texts, 4)
        counts.append(len(steps))
    assert counts[0] == counts[1]

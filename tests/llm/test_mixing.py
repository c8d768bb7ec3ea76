import re
from collections import defaultdict

import pytest

from keyfold.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _targets(sizes):
    """Shares by weight, taking out one source after another that would grow too much."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    stopped, left = set(), float(sum(sizes.values()))
    while True:
        open_ = [n for n in names if n not in stopped]
        share = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        over = [n for n in open_ if share[n] > 3 * sizes[n]]
        if not over:
            return share | {n: 3.0 * sizes[n] for n in stopped}
        stopped |= set(over)
        left -= sum(3.0 * sizes[n] for n in over)


def test_sources_reach_their_targets(documents, texts, empty):
    rows = mixing.mix(documents.drop("mix")).select("doc_id", "source", "mix.*").collect()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id] or ""))
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    expected = _targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 1.5 * longest[s] for s in sizes)
    again = mixing.mix(documents.drop("mix").repartition(5)).select("doc_id", "source", "mix.*").collect()
    assert sorted(r.doc_id * 10 + r.copies for r in rows) == sorted(r.doc_id * 10 + r.copies for r in again)
    assert mixing.take_mixed_documents(documents).count() == sum(r.copies for r in rows)
    assert mixing.take_mixed_documents(documents).columns == documents.columns
    assert mixing.mix(empty).count() == 0

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyfold.llm import packed_ids, packing, packing_plan, tokens


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for d, t in texts.items()}


def test_every_id_has_one_place_and_few_sequences_are_used(documents, ids, empty):
    rows = packing.pack(documents).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    assert set(pieces) == set(ids)
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids[doc_id])
        assert len(own) == 1 or all(r.length == 2048 for r in own[1:])
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) <= 2048
    least = -(-sum(map(len, ids.values())) // 2048)
    assert len(sequences) <= 1.02 * least + 2
    assert packing.pack(empty).count() == 0


def test_plan_holds_every_piece_once_and_is_near_the_bound():
    rng = np.random.default_rng(3)
    counts = np.bincount(np.minimum(rng.lognormal(5.5, 1.0, 50_000).astype(int) + 1, 2048), minlength=2049)
    plan = packing_plan.whole_plan(counts)
    held = Counter()
    for content, times in plan:
        assert sum(n * c for n, c in content) <= 2048
        for n, c in content:
            held[n] += c * times
    assert held == Counter({int(n): int(counts[n]) for n in np.flatnonzero(counts)})
    assert sum(t for _, t in plan) <= 1.005 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_matrices_give_back_every_document(documents, ids, empty):
    found = defaultdict(dict)
    for r in packed_ids.pack_ids(documents, block=200_000).collect():
        row, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u2")
        ends = r.cumulative_lengths
        assert len(row) == len(positions) == 2048 and not row[ends[-1] :].any()
        for doc_id, start, a, z in zip(r.doc_ids, r.starts, ends, ends[1:]):
            found[doc_id][start] = row[a:z]
            assert (positions[a:z] == np.arange(z - a)).all()
    for doc_id, own in ids.items():
        assert (np.concatenate([found[doc_id][s] for s in sorted(found[doc_id])]) == own).all()
    assert packed_ids.pack_ids(empty).count() == 0


def test_best_fit_takes_the_fullest_sequence():
    assert packed_ids.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


def test_ids_are_those_of_the_vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    vocabulary = tokens.read_vocabulary(tokens.vocabulary_path())
    for text in ["a <|endoftext|> b<|endoftext|>", "end " + " " * 2_000_000 + "of\n" * 3, "\n \t" * 400_000 + "<|endoftext|>", "a" * 300_000, "", "é \u3000 x"]:
        assert tokens.document_ids(text, vocabulary).tolist() == [*expected.encode(text, add_special_tokens=False).ids, tokens.END]

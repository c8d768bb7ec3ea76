from collections import defaultdict

from keyfold.llm import line_dedup

SPACES = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def test_same_lines_go_as_by_comparing_all_of_them(documents, texts):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[_key(line)].add(doc_id)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    assert gone
    found = {r.doc_id: r.lines for r in line_dedup.drop_repeated_lines(documents.drop("lines")).collect()}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if gone.get(_key(x), doc_id) == doc_id]
        assert ((found[doc_id].text or ""), found[doc_id].n_lines, found[doc_id].n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))


def test_own_columns_stay(documents, empty):
    assert line_dedup.remove_repeated_lines(documents).columns == documents.columns
    assert line_dedup.remove_repeated_lines(empty).count() == 0

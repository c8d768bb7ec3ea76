import re

from keyfold.llm import license_scan

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_and_contained_templates_equal_a_plain_search(documents, texts, empty):
    found = {r.doc_id: r for r in license_scan.scan(documents).collect()}
    half = license_scan.BLOCK // 2
    for doc_id, text in texts.items():
        words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        places, base = [], set()
        for label, phrase in license_scan.PHRASES.items():
            parts = phrase.split()
            own = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
            places += own
            base |= {label} if own else set()
        blocks = [set(words[i : i + 2 * half]) for i in range(0, max(1, len(words)), half)]
        templates = {k: set(v.split()) for k, v in license_scan.TEMPLATES.items()}
        similar = {k for k, t in templates.items() if any(len(t & b) >= 0.8 * len(t) for b in blocks)}
        r = found[doc_id]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if places else (None, None))
        assert (r.base_labels, r.labels) == (",".join(sorted(base)), ",".join(sorted(base | similar)))
        assert 0 <= r.score <= 1
    assert license_scan.scan(empty).count() == 0

import random
import re
from hashlib import sha256

import pytest

from martflow.llm import fill_in_middle
from martflow.llm.fill_in_middle import fill_in_middle_digests, fill_in_middle_texts


def expected(doc, text):
    """The rule in plain Python: form, prefix, middle and output."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abZ é漢🙂\n\t<>PSM0", k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["with <P> inside", "a <S>", "<M>", "", None, "a" * 50_000 + " 漢" * 40_000, "<P", "one"]
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("units", [7, fill_in_middle.PIECE_UNITS])
def test_equals_the_rule_and_gives_back_the_text(documents, monkeypatch, units):
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", units)
    given = [r for r in rows() if units > 7 or len(r[1] or "") < 1000]
    table = documents(given)
    wanted = {doc: expected(doc, text or "") for doc, text in given}
    texts = {r[0]: tuple(r[1:]) for r in fill_in_middle_texts(table).collect()}
    assert texts == wanted and {w[1] for w in wanted.values()} == {"plain", "psm", "spm"}
    for r in fill_in_middle_digests(table).collect():
        *facts, output = wanted[r.doc_id]
        assert list(r[1:5]) == facts and r.output_sha256 == sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == sha256((dict(given)[r.doc_id] or "").encode()).hexdigest()


def test_odd_rows(documents):
    table = documents([(1, "one text"), (1, "another, longer text"), (1, "one text"), (None, "x")])
    found = fill_in_middle_digests(table).collect()
    assert sorted(r.restored_sha256 for r in found) == sorted(sha256(t.encode()).hexdigest() for t in ["one text"] * 2 + ["another, longer text"])
    assert fill_in_middle_texts(table).count() == 3
    assert fill_in_middle_digests(documents([])).count() == 0 == fill_in_middle_texts(documents([])).count()

"""All credentials here are made up for the tests."""

from hashlib import sha256

from martflow.llm.secrets import find_secrets

ACCESS = "AKIA" + "ABCD1234" * 2
HEX = "0123456789abcdef" * 2
KEY = "xY7" * 8


def secrets(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return {r.doc_id: r for r in find_secrets(table).collect()}


def test_known_kinds(spark):
    text = f"é Password = 'abc123' TOKEN:x1 api_key=\"{HEX}\" {ACCESS} ffff {HEX[:23]}"
    r = secrets(spark, [(1, text, "a")])[1]
    start, key, access = text.index("Password"), text.index("api_key"), text.index("AKIA")
    value = text.index(HEX)
    expected = f"assign:{start}:{start + 18},assign:{key}:{value + 32},hex:{value}:{value + 32},access:{access}:{access + 20}"
    assert (r.n_assign, r.n_access, r.n_hex, r.spans) == (2, 1, 1, expected)
    assert r.base_sha256 == sha256(expected.encode()).hexdigest()


def test_values_of_many_owners_are_examples(spark):
    rows = [(i, f"use {KEY} and {ACCESS}", f"owner {i}") for i in range(5)] + [(9, f"my {KEY[::-1]} here", "owner 1")]
    found = secrets(spark, rows)
    assert (found[0].spans, found[0].n_owned, found[0].n_copied) == (f"access:{rows[0][1].index('AKIA')}:{len(rows[0][1])}", 0, 1)
    assert (found[9].spans, found[9].n_owned) == ("keylike:3:27", 1)


def test_repeated_ids_keep_their_own_spans(spark):
    table = spark.createDataFrame([(1, ACCESS, "a"), (1, "", "a"), (1, "x " + ACCESS, "a")], "doc_id long, text string, source string")
    assert sorted(r.spans for r in find_secrets(table).collect()) == ["", "access:0:20", "access:2:22"]


def test_odd_rows(spark):
    found = secrets(spark, [(1, None, None), (2, "", "a"), (3, "a" * 400_000, None), (None, "x", "a")])
    assert set(found) == {1, 2, 3} and found[1].spans == "" and found[1].base_sha256 == sha256(b"").hexdigest()
    assert found[3].n_hex == 1 and found[3].n_owned == 1
    assert secrets(spark, []) == {}

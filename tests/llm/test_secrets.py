"""Secret scans on texts whose credentials are all made up for the tests."""

import random
import re
import string

from airshed.llm import secrets

PROSE = ["the service reads its configuration from the environment and starts every worker", "rotate the credential before the login token expires",
         "send the authorization header with each request to the database"]


def _brute(text):
    found = []
    for m in re.finditer("""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
                         """["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end())] if len(m[2]) >= 6 else []
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_forms_match_brute_force():
    rng = random.Random(1)
    parts = ["password", "PassWd", "secret", "toKen", "token", "api_key", "APIkey", "=", ":", " ", "  ", '"', "'", "abc", "AKIA", "ABCDEFGH01234567", "deadbeef", "0123456789abcdef",
             "é", "🙂", "\n", "x9+/_", "ſecret"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert secrets.known_forms(text, text.lower()) == _brute(text)


def test_novel_strings_stand_out_from_identifiers(spark):
    rng = random.Random(2)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in range(40)]
    rows = [(i, f"🙂 export the credential {k} to continue") for i, k in enumerate(keys)]
    # Without a sensitive word near by, or made of common identifiers, a string is no secret.
    plain = [f"the build number is {keys[0]} today", "credential configurationEnvironment1 database", "the login token getAuthorizationHeader2 is read", "credential your_api_key_here1"]
    rows += [(100 + i, t) for i, t in enumerate(plain)] + [(200 + i, t) for i, t in enumerate(PROSE * 20)]
    rows += [(300, None), (301, ""), (None, f"password={keys[1]}"), (302, "the the " * 50_000 + f"credential {keys[2]}.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.secret_spans(docs, secrets.common_identifiers(docs)).collect()}
    assert len(found) == len(rows)
    caught = [i for i in range(len(keys)) if found[i] == [("novel", 24, 48)]]
    assert len(caught) >= 0.9 * len(keys)
    assert not any(spans for i, spans in found.items() if i is not None and 100 <= i < 302)
    assert found[None] == [("assign", 0, 33)]
    assert found[302] == [("novel", 400_011, 400_035)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.common_identifiers(docs) == b""
    assert secrets.secret_spans(docs, b"").count() == 0

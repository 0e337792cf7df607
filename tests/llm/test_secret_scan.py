import random
import re
import string

from texts import ODD, SCHEMA, rows

from loadcurve.llm import queries, secret_scan

# All credentials in this file are made up for the test.
LETTERS = string.ascii_letters + string.digits


def plain_fixed(text):
    """The formats written out plainly, as (start, kind, end)."""
    assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         text, re.I | re.A)
    return sorted([(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 12]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_fixed_formats_equal_their_plain_patterns():
    rng = random.Random(4)
    pieces = ["password", "PassWd", "secret", "toKen", "api_key", "APIKEY", "ſecret", "toKen", "=", ":", " ", "  ", '"', "'",
              "AKIA", "AKIA" + "Q7" * 7, "abcdef0123", "0123456789abcdef", "hello", "x.y-z_1", "AbC123+/=xyz", "é", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert secret_scan.fixed_spans(text) == plain_fixed(text)


def test_random_strings_are_told_from_ordinary_ones():
    rng = random.Random(9)
    made = [rng.choices(letters, k=rng.choice((24, 32, 40, 64)))
            for letters in (LETTERS, LETTERS + "+/", string.ascii_uppercase + "234567", "0123456789ABCDEF") for _ in range(200)]
    found = [secret_scan.evidence(secret_scan.randomness("".join(chars).encode())) >= 20 for chars in made]
    assert sum(found) > 0.9 * len(found)
    ordinary = ["getUserProfileInformation", "Donaudampfschifffahrtsgesellschaft", "/usr/local/lib/python/site-packages",
                "internationalization_of_names", "2024-01-31-backup-of-the-server", "aaaaaaaaaaaaaaaaaaaaaaaa",
                "abababababababababababab", "0123456789ABCDEF0123456789ABCDEF", "THE_END_OF_THE_WORLD_NEWS", "1234567812345678123",
                "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "articles/2023/12/how-to-bake-bread"]
    assert not [s for s in ordinary if secret_scan.evidence(secret_scan.randomness(s.encode())) >= 20]


def test_false_share_bounds_each_length_class():
    counts = [(5, 0, 900), (5, 20, 80), (5, 40, 20), (6, 0, 10), (7, 60, 5)]
    # Of 1,000 candidates, 10 reach strength 20 by chance, which is a tenth of the 100 that do.
    assert secret_scan.least_evidence(counts, 0.1) == {5: 20, 7: 60}
    assert secret_scan.least_evidence(counts, 0.01) == {5: 40, 7: 60}
    assert secret_scan.least_evidence([], 0.1) == {}


def test_spans_of_a_corpus(spark):
    rng = random.Random(2)
    key = "Zq" + "".join(rng.choices(LETTERS, k=38))
    texts = ODD + [f"the key {key} was left here", f"é token={key}, more", key, "a " * 5000 + key] + ["ordinarylongcompoundword"] * 50
    found = {r.doc_id: [tuple(s) for s in r.secrets]
             for r in secret_scan.find_secrets(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    first = len(ODD)
    assert found[first] == [("random", 8, 48)] and found[first + 2] == [("random", 0, 40)]
    assert found[first + 1] == [("assign", 2, 48)] and found[first + 3] == [("random", 10000, 10040)]
    assert not any(spans for doc, spans in found.items() if doc < first or doc > first + 3)


def test_many_spans_take_linear_time():
    text = "token=abcdefgh12345678 Zq9Xk2Lm8Rt4Vw6Yb1Nc " * 20_000
    taken = secret_scan.fixed_spans(text)
    assert len(taken) == 20_000 and len(secret_scan.candidate_spans(text, taken)) == 20_000


def test_documents_table(spark, data_root):
    folder = str(data_root / "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.secret_spans(spark, folder).collect():
        fixed = plain_fixed(texts[r.doc_id])
        written = [f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in fixed]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == kind for s in fixed) for kind in range(3)]
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == written

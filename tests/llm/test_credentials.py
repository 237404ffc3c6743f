import hashlib
import re

from sensorlag.llm import credentials

# All credentials below are made up for the test.
KEY_ID = "AKIA" + "ABCDEFGH12345678"
OPAQUE = "aB3" + "dEfGh1JkLmN0pQrStUvWxYz" * 2
TEXTS = [
    f"é {KEY_ID} and later {OPAQUE} at https://service.example/api",
    f"{OPAQUE} stands alone; see https://service.example/api",
    "PASSWORD = 'short' then Api_Key:abcdefghijkl; token=secret=abcdefghijklmnop",
    f"user: jane.doe {'.' * 500} password: correct-horse-battery",
    f"{'deadbeef' * 4} login=jane https://far.example/",
    "secret : token = abcdefghijklmnop", "AKIASHORT AKIA", "", None, "token" * 20_000, "a" * 100_000,
]


def _base(text):
    text, out = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out += [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(out, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_strong_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_hex int")
    rows = {r.doc_id: r for r in credentials.secret_report(docs).collect()}
    for i, text in enumerate(TEXTS):
        base = _base(text)
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in base)
        assert rows[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(
            sum(k == kind for k, *_ in base) for kind in ("assign", "access", "hex"))
        assert set(filter(None, joined.split(","))) <= set(rows[i].spans.split(","))


def test_weak_parts_need_their_complement():
    kinds = lambda text: [credentials.KINDS[k] for *_, k in credentials.find_spans(text)]
    assert kinds(TEXTS[0]) == ["access", "opaque", "endpoint"]
    assert kinds(TEXTS[1]) == []
    assert kinds(TEXTS[3]) == ["user", "assign"]  # far apart, but in one block
    assert kinds(TEXTS[3].replace("." * 500, "\n \n" + "." * 500)) == ["assign"]
    assert kinds(TEXTS[4]) == ["hex", "user", "endpoint"]


def test_blocks_of_any_length_link_their_parts():
    kinds = lambda text: [credentials.KINDS[k] for *_, k in credentials.find_spans(text)]
    block = f"login: jane\n{'# a comment' * 200}\nurl: https://service.example/\n{'# more' * 500}\nkey {OPAQUE}\n"
    assert kinds(block) == ["user", "endpoint", "opaque"]
    assert kinds(block.replace("\nkey", "\n\nkey")) == []
    # The address has an identifier in its own block; a string that is not reported doesn't justify it.
    assert kinds(f"{KEY_ID} https://service.example/ {'.' * 150}\n\n{'.' * 100}{OPAQUE}") == ["access"]


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, f"id {KEY_ID}, fine", None), (2, None, "x"), (3, "clean", "y")], "doc_id long, text string, spans string")
    out = credentials.redact_documents(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "id [access], fine", None), (2, None, "x"), (3, "clean", "y")]
    assert credentials.secret_report(docs.limit(0)).count() == 0

"""Secret spans. Every credential below is made up for the test."""

from __future__ import annotations

import base64
import hashlib
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnrisk.llm import secrets


def der(tag, body):
    size = len(body)
    head = bytes([size]) if size < 128 else (lambda n: bytes([0x80 + len(n)]) + n)(size.to_bytes((size.bit_length() + 7) // 8, "big"))
    return bytes([tag]) + head + body


def number(n):
    return der(2, n.to_bytes(n.bit_length() // 8 + 1, "big"))


RSA = der(0x30, b"".join(number(n) for n in (0, 3**600, 65537, 5**300, 7**200, 11**150, 3, 5, 7)))
WRAPPED = der(0x30, number(0) + der(0x30, der(6, b"\x2a\x86\x48") + der(5, b"")) + der(4, RSA))
SSH = b"".join(len(x).to_bytes(4, "big") + x for x in (b"ssh-ed25519", bytes(range(32))))
HEADER = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")


def kinds(text):
    return [(text[a:b], kind) for a, b, kind in secrets.confirmed_spans(text)]


def test_encoded_keys_are_confirmed_by_structure():
    for data, kind in ((RSA, "der_key"), (WRAPPED, "der_key"), (SSH, "ssh_key"), (secrets.SSH_MAGIC + bytes(60), "ssh_key")):
        text = base64.b64encode(data).decode()
        assert kinds(f"see {text} here") == [(text, kind)]
        lines = base64.encodebytes(data).decode().strip()
        assert kinds(f"-----BEGIN KEY-----\n{lines}\n-----END KEY-----") == [(lines, kind)]
        assert kinds(f"{lines}\nwords follow") == [(lines, kind)]
        assert (data.hex(), kind) in kinds(f"hex {data.hex()}.")
        broken = base64.b64encode(data[:-3]).decode()
        assert kinds(broken) == [] or data.startswith(secrets.SSH_MAGIC)


def test_keys_in_indented_and_escaped_lines():
    for data in (RSA, WRAPPED):
        lines = base64.encodebytes(data).decode().strip()
        for between in ("\n    ", "\r\n\t", " \n", "\\n", "\\r\\n", "\\\\n"):
            key = lines.replace("\n", between)
            assert kinds(f"key: -----BEGIN KEY-----{between}{key}{between}-----END KEY-----{between}") == [(key, "der_key")]
            assert kinds(f"{key}{between}words follow") == [(key, "der_key")]
        escaped = json.dumps({"key": f"-----BEGIN KEY-----\n{lines}\n-----END KEY-----\n"})
        assert kinds(escaped) == [(json.dumps(lines)[1:-1], "der_key")]


def test_each_of_several_keys_in_a_row_is_found():
    private = secrets.SSH_MAGIC + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + b"\0\0\0\1" + b"".join(
        len(x).to_bytes(4, "big") + x for x in (SSH, bytes(range(120))))
    keys = [(RSA, "der_key"), (WRAPPED, "der_key"), (SSH, "ssh_key"), (private, "ssh_key")]
    for wrap in (lambda data: base64.b64encode(data).decode(), lambda data: base64.encodebytes(data).decode().strip()):
        for between in ("\n", "\n  ", "\\n"):
            texts = [(wrap(data).replace("\n", between), kind) for data, kind in keys]
            for one in texts:
                assert kinds(between.join([one[0]] * 3)) == [one] * 3
                assert kinds(between.join([one[0], "first", "second", "third"])) == [one]
                assert kinds(between.join(["x" * 50, one[0], "word"])) == [one]
            assert kinds(between.join(t for t, _ in texts)) == texts


def test_signed_tokens_need_a_header_with_an_algorithm():
    token = f"{HEADER}.eyJzdWIiOiIxIn0.c2lnbmF0dXJl"
    assert kinds(f"Bearer {token}") == [(token, "signed_token")]
    assert kinds("eyJub3QiOiAianNvbg.eyJzdWIiOiIxIn0.c2ln") == []


def slow_base(text):
    found = []
    for kind, pattern in (("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
                          ("access", r"AKIA[A-Z0-9]+"), ("hex", r"[0-9a-f]+")):
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 12, "access": 18, "hex": 16}[kind]:
                found.append((*m.span(), kind))
    return found


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["password", "API_KEY", "toKen", "token", "=", ":", " ", "'", "AKIA", "AKIAB2", "0a1f", "9" * 9,
                                 "ZZZZZZZ", "é", "\n", "-", "secret: "]), max_size=25).map("".join))
def test_base_patterns_equal_the_plain_expressions(text):
    assert secrets.base_spans(text) == slow_base(text)


def test_report_rows(make_docs):
    text = "é password = 'abcdefghijkl' AKIAABCDEFGHIJKLMN 0123456789abcdef0"
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, "x " * 100_000 + "token:0123456789abcdef")]
    got = secrets.find_secrets(make_docs(rows).withColumn("spans", F.lit(1)))
    found = sorted(([tuple(s) for s in r["spans"]] for r in got.collect()), key=len)
    assert [len(x) for x in found] == [0, 0, 2, 3, 3]
    assert found[3] == [("assign", 2, 26), ("access", 28, 46), ("hex", 47, 64)]
    assert found[2] == [("assign", 200_000, 200_022), ("hex", 200_006, 200_022)]
    assert secrets.find_secrets(make_docs([])).count() == 0


def test_job_digest_lists_the_pattern_matches(spark, sf001):
    rows = {r["doc_id"]: r for r in secrets.secret_report(spark, sf001).collect()}
    order = {"assign": 0, "access": 1, "hex": 2}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        spans = sorted(slow_base(r["text"] or ""), key=lambda s: (s[0], order[s[2]]))
        listed = ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
        assert rows[r["doc_id"]]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert rows[r["doc_id"]]["n_hex"] == sum(s[2] == "hex" for s in spans)

"""Secrets in texts: pattern matches, and encoded keys confirmed by their structure.

Patterns find assigned passwords, access-key ids and hexadecimal strings. Long base64 or
hexadecimal strings are also decoded and reported as keys or tokens only if the bytes
parse: DER key structures whose nested lengths fit, SSH key records, or a signed token's
JSON header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.common import read_documents, text_rows

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("der_key", "ssh_key", "signed_token")

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ASSIGN_MIN = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: What stands between the lines of a key: a line break, also escaped as in JSON strings, and indentation.
LINE_BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")

#: Encoded candidates: base64 text of 40 characters or more, also over several lines of equal
#: length as key files have it, tokens of three base64url parts, and hexadecimal text.
#: The letter of an escaped line break is no part of the text behind it.
ENCODED = re.compile(rf"(?:(?<!\\)|(?![nrt]))[A-Za-z0-9+/_-]{{40,}}(?:{LINE_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
HEX_ENCODED = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{2}){32,}(?![0-9A-Za-z])")

SEQUENCE, INTEGER, BIT_STRING, OCTET_STRING, OBJECT_ID = 0x30, 0x02, 0x03, 0x04, 0x06
SSH_MAGIC = b"openssh-key-v1\0"
#: Kinds of SSH key records, and how many fields they have.
SSH_NAMES = {b"ssh-rsa": 3, b"ssh-dss": 5, b"ssh-ed25519": 2, b"ecdsa-sha2-": 3}
#: How an encoded key starts: a DER sequence, an SSH record or an SSH private key.
KEY_START = re.compile(r"M[A-P]|AAAA|b3BlbnNz")


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
            if size < 0x80:
                return None
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are a private or public key: RSA or EC fields, or an algorithm with a wrapped key."""
    outer = der_items(data) if data[:1] == bytes([SEQUENCE]) else None
    if not outer or len(outer) != 1:
        return False
    fields = der_items(outer[0][1])
    if not fields:
        return False
    tags = [tag for tag, _ in fields]

    def algorithm(k: int) -> bool:
        inner = der_items(fields[k][1])
        return bool(inner) and inner[0][0] == OBJECT_ID

    if tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING]:
        return algorithm(1)
    if tags == [SEQUENCE, BIT_STRING]:
        return algorithm(0)
    if tags[:2] == [INTEGER, OCTET_STRING]:
        return fields[0][1] == b"\x01" and len(fields[1][1]) >= 16
    return len(tags) >= 6 and set(tags) == {INTEGER} and max(len(x) for _, x in fields) >= 32


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an SSH key record: its magic, or length-prefixed fields that fill it exactly."""
    if data.startswith(SSH_MAGIC):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        if size > len(data) - at - 4:
            return False
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith(tuple(SSH_NAMES))


def decoded(text: str, most: int | None = None) -> bytes:
    """Bytes of a base64 or base64url string; empty if it is none. ``most`` limits the characters read, in fours."""
    plain = LINE_BREAK.sub("", text).replace("=", "").translate(str.maketrans("-_", "+/"))
    if most is not None:
        plain = plain[: min(most, len(plain)) // 4 * 4]
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def key_kind(data: bytes) -> str | None:
    return "der_key" if is_der_key(data) else "ssh_key" if is_ssh_key(data) else None


def key_length(data: bytes) -> int | None:
    """Bytes of the key that ``data`` starts with, by its own lengths; None if they don't tell."""

    def fields_end(at: int, count: int) -> int:
        for _ in range(count):
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at

    if data[:1] == bytes([SEQUENCE]):
        wide = data[1] & 0x7F if len(data) > 1 and data[1] & 0x80 else 0
        return 2 + wide + int.from_bytes(data[2:2 + wide] if wide else data[1:2], "big")
    if data.startswith(SSH_MAGIC):  # cipher, key derivation and its options, the number of keys, each public key, the private part
        at = fields_end(len(SSH_MAGIC), 3)
        keys = int.from_bytes(data[at:at + 4], "big")
        return fields_end(at + 4, keys + 1) if 1 <= keys <= len(data) else None
    for name, count in SSH_NAMES.items():
        if data[4:].startswith(name):
            return fields_end(0, count)
    return None


def is_token_header(part: str) -> bool:
    """Whether a token's first part decodes to a JSON object that names a signing algorithm."""
    try:
        header = json.loads(decoded(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Pattern matches as ``(start, end, kind)``; a match with a value too short still takes its characters."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_MIN]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return spans + [(*m.span(), "hex") for m in HEX.finditer(text)]


def keys_in_lines(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """Keys among the base64 lines of ``text[start:end]``: each starts and ends with a line.

    A key's own length tells where it ends, so other keys or words may follow on the next lines.
    """
    breaks = [m.span() for m in LINE_BREAK.finditer(text, start, end)]
    lines = list(zip([start, *(b for _, b in breaks)], [*(a for a, _ in breaks), end], strict=True))
    ends = [0]  # code points of base64 up to each line's end
    for a, b in lines:
        ends.append(ends[-1] + len(text[a:b].rstrip("=")))
    first = 0
    while first < len(lines):
        a, found = lines[first][0], None
        if KEY_START.match(text, a):
            head = decoded(text[a:min(end, a + 100)], 40)
            if not head.startswith(bytes([SEQUENCE])) and (head.startswith(SSH_MAGIC) or head[4:].startswith(tuple(SSH_NAMES))):
                head = decoded(text[a:end], end - a)
            if length := key_length(head):
                chars = ends[first] + (4 * length + 2) // 3
                line = bisect_left(ends, chars) - 1
                tried = [line] if line < len(lines) and ends[line + 1] == chars else []
            else:  # an unfinished private key: the word after it may have been taken for its last line
                tried = [len(lines) - 1, len(lines) - 2] if head.startswith(SSH_MAGIC) else []
            found = next((x for x in tried if x >= first and key_kind(decoded(text[a:lines[x][1]]))), None)
        if found is not None:
            yield a, lines[found][1], key_kind(decoded(text[a:lines[found][1]]))
            first = found
        first += 1


def confirmed_spans(text: str) -> list[tuple[int, int, str]]:
    """Encoded strings whose bytes parse as a key or whose header parses as a signed token's."""
    spans = [key for m in ENCODED.finditer(text) for key in keys_in_lines(text, *m.span())]
    for m in HEX_ENCODED.finditer(text):
        if kind := key_kind(bytes.fromhex(m[0])):
            spans.append((*m.span(), kind))
    if "eyJ" in text:
        spans += [(*m.span(), "signed_token") for m in SIGNED.finditer(text) if is_token_header(m[1])]
    return spans


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` per row: all spans as structs of kind, start and end, by start and then kind.

    Offsets count code points; the end is exclusive. Null and empty texts have no spans.
    Repeated rows are reported each, and columns other than id and text are ignored.
    """
    order = {kind: k for k, kind in enumerate(BASE_KINDS + CONFIRMED_KINDS)}
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                found = base_spans(text) + confirmed_spans(text) if text else []
                found.sort(key=lambda x: (x[0], order[x[2]]))
                rows.append([{"kind": k, "start": a, "end": b} for a, b, k in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], names=["id", "spans"])

    kind = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                     T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("spans", kind)])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern matches, and all spans as text."""
    found = find_secrets(read_documents(spark, data_dir))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))

"""Find and redact secrets in texts.

Three patterns find secrets by their form. A sliding window then finds further
ones by their randomness: within each long unbroken string it keeps character
counts, updates the Shannon entropy as one character enters and one leaves,
and reports stretches whose entropy is too high for words. An allow-list
suppresses strings that are random-looking but harmless.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 6, 20, 24

# Strings long enough to hold a key; every access and hex secret lies in one.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Per character class: its characters and the entropy in bits from which a
# window is random. A window of 20 different characters has 4.32 bits.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]{20,}"), 3.2),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.9),
)
# Words, numbers and UUIDs, and rules drawn in text.
ALLOWED = re.compile(
    r"[A-Z]?[a-z]+(?:[-_/][A-Z]?[a-z]+)*|[A-Z]+(?:[-_/][A-Z]+)*|[0-9_=/+-]+"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Documented example keys; what stands beside one in the same string is not allowed with it.
EXAMPLE_KEY = re.compile(r"AKIA[A-Z0-9]{9}EXAMPLE|[A-Za-z0-9+/]{30}EXAMPLEKEY")
_TERM = [0.0] + [n / WINDOW * math.log2(n / WINDOW) for n in range(1, WINDOW + 1)]


def random_stretches(text: str, threshold: float) -> list[tuple[int, int]]:
    """Stretches of ``text`` covered by windows of at least that entropy."""
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERM[n + 1] - _TERM[n] if n < WINDOW else 0.0
        if i >= WINDOW:
            left = text[i - WINDOW]
            n = counts[left]
            counts[left] = n - 1
            total += _TERM[n - 1] - _TERM[min(n, WINDOW)]
        if i >= WINDOW - 1 and -total >= threshold:
            start = i - WINDOW + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` in code points, in order; a null text has none."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGN]
    for run in CANDIDATE.finditer(text):
        at, string = run.start(), run.group()
        spans += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(string)
                  if m.end() - m.start() >= MIN_ACCESS]
        spans += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(string)
                  if m.end() - m.start() >= MIN_HEX]
        if ALLOWED.fullmatch(string):
            continue
        string = EXAMPLE_KEY.sub(lambda m: " " * len(m.group()), string)
        spans += {(at + part.start() + a, 3, at + part.start() + b)
                  for form, threshold in CLASSES for part in form.finditer(string)
                  for a, b in random_stretches(part.group(), threshold)}
    # A random stretch inside a secret that a pattern found adds nothing.
    kept, covered = [], 0
    for span in sorted(spans):
        if span[1] < 3:
            covered = max(covered, span[2])
        if span[1] < 3 or span[2] > covered:
            kept.append(span)
    return kept


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each stretch of secrets replaced by ``mark``."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the spans of the three
    patterns, ``base_sha256`` digests their list, and ``spans`` lists all
    spans as ``kind:start:end``. A null or empty text has none. Repeated rows
    give repeated results; other columns of the input are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = find_secrets(text.as_py())
                base = [s for s in spans if s[1] < 3]
                kinds = [s[1] for s in base]
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                             hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))], names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
              "n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced; clean texts stay as they are."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([redact(text.as_py()) for text in batch.column("text")], batch.schema.field("text").type)
            yield batch.set_column(at, batch.schema.field("text"), texts)

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Find credentials in texts: known patterns, and strings too random to be words.

Patterns catch assignments to telling names, access keys and long hexadecimal strings.
Beyond them, every long unbroken string is scanned with a sliding window whose character
counts are updated one step at a time; where the Shannon entropy reaches what is usual
for random characters of its class, the string is reported. An allow-list takes out known
placeholders and the words and short numbers of paths and identifiers, but not what stands
beside them.
"""

from __future__ import annotations

import hashlib
import math
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table
from cinerank.sinks.workspace import pickle_package_by_value

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

# All strings that can hold an access key, a hexadecimal secret or an entropy window.
LONG = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character class and the bits per character above which a window counts as random.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).+"), 3.7),
    (re.compile(r"(?=.*[a-z].*[A-Z].*[a-z].*[A-Z]).+"), 4.0),
)
UUID = "(?<![0-9a-f])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-f])"
PLACEHOLDER = re.compile(f"example|placeholder|changeme|0123456789|abcdefghij|{UUID}", re.I)
SEGMENT = re.compile(r"[A-Za-z0-9]+")
# What paths and identifiers are made of: words, perhaps joined by capitals, capitals, numbers
# up to the length of a date, and short mixtures such as log4j2. Shorter ones tell nothing.
ORDINARY = re.compile(
    r"(?=.{4})(?:[a-z]*(?:[A-Z][a-z]{2,})*[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]{1,8}|[A-Za-z]{0,4}[0-9]{1,4}[a-z]{0,2}[0-9]?)"
)

SCHEMA = "n_assign long, n_access long, n_hex long, n_entropy long, base_sha256 string, spans string"


def random_span(string: str, least: float, window: int = WINDOW) -> tuple[int, int] | None:
    """First to last character of the windows whose entropy is at least ``least`` bits."""
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, None
    for i, c in enumerate(string):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= window:
            old = string[i - window]
            n = counts[old]
            counts[old] = n - 1
            total -= weight[n] - weight[n - 1]
        if i >= window - 1 and math.log2(window) - total / window >= least:
            first = i - window + 1 if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def unlisted_parts(string: str) -> list[tuple[int, str]]:
    """``(start, part)`` of what the allow-list leaves of a string.

    It takes out placeholders and, between separators, ordinary segments. The latter must make
    up a third of the string, as a random one can hold a short segment that looks ordinary.
    What stays between two of these is one part.
    """
    listed = [m.span() for m in PLACEHOLDER.finditer(string)]
    ordinary = [m.span() for m in SEGMENT.finditer(string) if ORDINARY.fullmatch(m[0])]
    if 3 * sum(last - first for first, last in ordinary) >= len(string):
        listed += ordinary
    parts, start = [], 0
    for first, last in [*sorted(listed), (len(string), len(string))]:
        if first - start >= WINDOW:
            parts.append((start, string[start:first]))
        start = max(start, last)
    return parts


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every finding, by start; kinds are places in ``KINDS``."""
    text = text or ""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= MIN_ASSIGNED:
                found.append((m.start(), 0, m.end()))
    for long in LONG.finditer(text):
        for kind, pattern, least in ((1, ACCESS, MIN_ACCESS), (2, HEX, MIN_HEX)):
            for m in pattern.finditer(text, long.start(), long.end()):
                if m.end() - m.start() >= least:
                    found.append((m.start(), kind, m.end()))
        for m in CANDIDATE.finditer(text, long.start(), long.end()):
            for start, part in unlisted_parts(m[0]):
                least = next((bits for characters, bits in CLASSES if characters.fullmatch(part)), math.inf)
                if least < math.inf and (span := random_span(part, least)):
                    found.append((m.start() + start + span[0], 3, m.start() + start + span[1]))
    return sorted(found)


def scan(documents: DataFrame) -> DataFrame:
    """The secrets in every document.

    Takes ``doc_id, text``; other columns are ignored. Returns ``doc_id``, the number of
    findings of each kind, ``base_sha256`` (digest of the pattern findings alone) and
    ``spans``: all findings as ``kind:start:end`` in characters, joined by commas. Null
    texts hold none. One row per input row.
    """
    pickle_package_by_value()

    @F.pandas_udf(SCHEMA)
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = find_secrets(text)
            named = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in found]
            base = ",".join(span for kind, span in named if kind < 3)
            counts = [sum(kind == k for kind, _ in named) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(s for _, s in named)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_entropy", "base_sha256", "spans"])

    return documents.select("doc_id", of("text").alias("found")).select("doc_id", "found.*")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan(read_table(spark, data_dir, "documents"))

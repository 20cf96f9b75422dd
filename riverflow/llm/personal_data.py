"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

* e-mail and IP addresses, card numbers (Luhn) and international phone numbers are reported
  whenever they pass their check; nearby words such as "card" or "call" only raise the score.
* IBANs (mod 97), national phone numbers and US social security numbers look like ordinary
  text more often, so they are reported only from a score of ``MIN_SCORE``.

Whole texts are scanned, one pass per document in an Arrow UDF; nothing is shuffled.
Null and empty texts have no spans.  Positions count code points.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverflow.llm import shared
from riverflow.llm.shared import SPANS_ARROW

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban", "phone_national", "ssn")
MIN_SCORE = 0.6
CONTEXT_CHARS = 40

# Score without context, and the words nearby that add 0.3 to it.
SCORES = {
    "email": (0.9, r"mail|contact|write to"),
    "ip": (0.6, r"\bip\b|address|host|server|login"),
    "card": (0.7, r"card|visa|credit|payment|karte|carte|tarjeta"),
    "phone": (0.7, r"phone|\btel\b|call|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono"),
    "iban": (0.7, r"iban|account|bank|konto|compte|cuenta"),
    "phone_national": (0.4, r"phone|\btel\b|call|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono"),
    "ssn": (0.4, r"\bssn\b|social security"),
}
CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, (_, words) in SCORES.items()}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind keeps a long digit run from being tried again from each of its digits.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Characters of an IBAN by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28,
    "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20,
    "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
    "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20}
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?=[ A-Z0-9])")
IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}
PHONE_NATIONAL = re.compile(r"(?<![0-9+(-])\(?[0-9]{3,4}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Check digit of payment card numbers."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    """Check digits of an IBAN: letters count from 10, the first four characters move to the end."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _emails(text: str):
    """Spans of a local part before each ``@`` that a dotted domain follows.

    Starting from the ``@`` keeps the time linear where a text has long runs without one.
    """
    free = 0
    for m in EMAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _numbers(text: str):
    """Candidate spans made of digits that pass their checks: kind, start, end."""
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and luhn(d):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m.group())) <= 15:
                yield "phone", m.start(), m.end()
    for m in IBAN_START.finditer(text):
        rest = IBAN_REST[IBAN_LENGTHS[m[1]]].match(text, m.end()) if m[1] in IBAN_LENGTHS else None
        if rest and mod_97((m.group() + rest.group()).replace(" ", "")):
            yield "iban", m.start(), rest.end()
    for kind, pattern in (("phone_national", PHONE_NATIONAL), ("ssn", SSN)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def find_spans(text: str | None) -> list[dict]:
    """All personal data of one text, by start and then kind."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += _numbers(text)
    base = [(start, end) for kind, start, end in found if kind in BASE_KINDS]
    spans = []
    for kind, start, end in found:
        score = SCORES[kind][0]
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        if CONTEXT[kind].search(near):
            score = min(1.0, score + 0.3)
        if kind in BASE_KINDS or score >= MIN_SCORE and not any(a < end and start < b for a, b in base):
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


@F.arrow_udf(shared.SPANS)
def personal_data(texts: pa.Array) -> pa.Array:
    """Column function: the spans of personal data of each text."""
    return pa.array([find_spans(t) for t in texts.to_pylist()], type=SPANS_ARROW)


def redact(text: str, spans: list[dict]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one mark."""
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at:s["start"]], f"<{s['kind'].upper()}>"]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Column function: each text with its personal data replaced; null stays null."""
    return pa.array([t and redact(t, find_spans(t)) for t in texts.to_pylist()], type=pa.string())


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, all spans, and a digest of the base spans."""
    found = shared.documents(spark, folder).select("doc_id", personal_data("text").alias("found"))
    return shared.span_report(found, BASE_KINDS)

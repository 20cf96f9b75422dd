"""Personal data and secrets. All addresses, numbers and credentials here are made up for the tests."""

import hashlib
import random
import re

from riverflow.llm import personal_data, secret_scan, shared

TEXTS = "doc_id long, text string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The base kinds straight from their patterns, without any shortcut."""
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m.group().split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and personal_data.luhn(digits),
                "phone": lambda: 10 <= len(digits) <= 15}[kind]():
                yield kind, m.start(), m.end()


def test_base_spans_equal_plain_patterns():
    draw = random.Random(5)
    pieces = ["a.b@c.de", "@", "@x.y", "1.2.3.4", "300.1.1.1", ".5", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (555) 010-9999", "+", "-", " ", " ", "ä", "word", "007", "%"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 12)))
        found = {(s["kind"], s["start"], s["end"]) for s in personal_data.find_spans(text)
                 if s["kind"] in personal_data.BASE_KINDS}
        assert found == set(plain_spans(text)), text


def test_checksums_and_context_decide_the_other_kinds():
    def kinds(text):
        return [s["kind"] for s in personal_data.find_spans(text)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32") == ["iban"]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 33") == []
    assert kinds("BE68 5390 0754 7034 IS MINE, GB82WEST12345698765432 DE89 3704 0044 0532 0130 00") == ["iban"] * 3
    assert kinds("call 555-010-9999 now") == ["phone_national"] and kinds("part 555-010-9999 now") == []
    assert kinds("x" * 300_000) == [] and kinds("1" * 300_000) == []
    assert personal_data.redact("to a@b.cd!", personal_data.find_spans("to a@b.cd!")) == "to <EMAIL>!"


def test_span_report_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "é a@b.cd 1.2.3.4")], TEXTS)
    found = docs.select("doc_id", personal_data.personal_data("text").alias("found"))
    rows = shared.span_report(found, personal_data.BASE_KINDS).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [r["base_sha256"] for r in rows[:3]] == [empty] * 3
    assert rows[3]["spans"] == "email:2:8,ip:9:16" and rows[3]["n_email"] == rows[3]["n_ip"] == 1


def test_ledger_scans_each_content_once(spark, tmp_path):
    secret = "token = 'abcdef123'"
    first = spark.createDataFrame([("a", secret), ("b", secret), ("c", None), ("d", "clean")], "path string, text string")
    second = spark.createDataFrame([("e", secret), ("f", "AKIA" + "B" * 16)], "path string, text string")
    ledger = str(tmp_path / "ledger")
    found = {r["path"]: [s["kind"] for s in r["found"]] for r in secret_scan.scan_versions(first, ledger).collect()}
    assert found == {"a": ["assign"], "b": ["assign"], "c": [], "d": []}
    assert secret_scan.read_ledger(spark, ledger).count() == 3
    found = {r["path"]: [s["kind"] for s in r["found"]] for r in secret_scan.scan_versions(second, ledger).collect()}
    assert found == {"e": ["assign"], "f": ["access"]}
    assert secret_scan.read_ledger(spark, ledger).count() == 4


def test_contents_appended_twice_count_once(spark, tmp_path):
    # Made-up secret; the other columns have the names that the scan uses itself.
    rows = spark.createDataFrame([("a", "token = 'abcdef123'", "old"), ("b", "clean", "old")], "blob string, text string, found string")
    ledger = str(tmp_path / "ledger")
    secret_scan.scan_versions(rows, ledger).count()
    part = f"{ledger}/rules={secret_scan.RULES_VERSION}"
    spark.read.parquet(part).coalesce(1).write.parquet(f"{tmp_path}/copy")
    spark.read.parquet(f"{tmp_path}/copy").write.mode("append").parquet(part)
    found = secret_scan.scan_versions(rows, ledger).collect()
    assert sorted((r["blob"], len(r["found"])) for r in found) == [("a", 1), ("b", 0)]


def test_every_secret_has_a_hint():
    samples = ["API_KEY: zzzzzz", "passwd=hunter22", "f" * 24, "AKIA" + "0" * 16, "-----BEGIN RSA PRIVATE KEY-----",
               "ghp_" + "x" * 36, "xoxb-1234567890", "eyJ" + "a" * 10 + ".eyJ" + "b" * 10 + "." + "c" * 10]
    for text in samples:
        assert secret_scan.find_secrets(text) and re.search(secret_scan.HINT_PATTERN, text)
    assert not secret_scan.find_secrets("token = abc") and not secret_scan.find_secrets("F" * 30)

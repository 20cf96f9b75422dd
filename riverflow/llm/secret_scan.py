"""Secrets in versioned texts, with a ledger of the contents that were already scanned.

Every version of every path is addressed by the SHA-256 of its text.  The ledger, a Parquet
table partitioned by rule version, keeps the findings of each content.  A run scans only the
contents that the ledger lacks for the current rules and then joins the findings back to all
paths.  A content with many paths is scanned once, and a new rule version scans all afresh.

Only texts that hold one of the cheap hints of ``HINT_PATTERN`` leave their partition for the scan;
the others can have no finding and enter the ledger as clean.  A null text counts as empty.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm import shared
from riverflow.llm.shared import SPANS_ARROW
from riverflow.session import scratch_path

# Change this whenever a rule changes: the ledger then counts every content as unseen.
RULES_VERSION = 1

BASE_KINDS = ("assign", "access", "hex")
# kind, pattern, least length of the group, group, score
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 6, 2, 0.7),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 20, 0, 0.9),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 24, 0, 0.5),
    ("private_key", re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"), 0, 0, 1.0),
    ("vcs_token", re.compile(r"(?<![A-Za-z0-9_])gh[pousr]_[A-Za-z0-9]{36,}"), 0, 0, 1.0),
    ("chat_token", re.compile(r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{10,}"), 0, 0, 1.0),
    ("signed_token", re.compile(r"(?<![A-Za-z0-9])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
     0, 0, 0.9),
)
KINDS = tuple(rule[0] for rule in RULES)
# A text without any of these has no finding of any rule.
HINT_PATTERN = r"(?i)password|passwd|secret|token|api_?key|AKIA|-----BEGIN|gh[pousr]_|xox[abprs]-|eyJ|[0-9a-f]{24}"


def find_secrets(text: str | None) -> list[dict]:
    """All secrets of one text, by start and then kind."""
    spans = []
    for kind, pattern, least, group, score in RULES if text else ():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                spans.append({"kind": kind, "start": m.start(), "end": m.end(), "score": score})
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


@F.arrow_udf(shared.SPANS)
def secrets(texts: pa.Array) -> pa.Array:
    """Column function: the secrets of each text."""
    return pa.array([find_secrets(t) for t in texts.to_pylist()], type=SPANS_ARROW)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """Contents scanned with the current rules, each once, or None before the first run.

    Runs that overlap in time can both append a content.
    """
    try:
        return spark.read.parquet(f"{ledger}/rules={RULES_VERSION}").groupBy("blob").agg(F.first("found").alias("found"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_versions(versions: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Findings of every row of ``versions``: its other columns and ``found``, which replaces an old column of that name.

    ``ledger`` is a folder that runs share; this run appends the contents it scanned.  A run
    that fails before its append leaves the ledger as it was.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    addressed = versions.select(F.sha2(content, 256).alias("blob"),
                                F.when(content.rlike(HINT_PATTERN), content).alias("suspect"))
    seen = read_ledger(spark, ledger)
    if seen is not None:
        addressed = addressed.join(seen.select("blob"), "blob", "left_anti")
    unseen = addressed.groupBy("blob").agg(F.max("suspect").alias("suspect"))
    unseen.select("blob", secrets("suspect").alias("found")) \
        .write.mode("append").parquet(f"{ledger}/rules={RULES_VERSION}")

    others = [versions[c] for c in versions.columns if c.lower() not in (text.lower(), "found")]
    paths = versions.select(F.struct(*others).alias("path"), F.sha2(content, 256).alias("blob"))
    return paths.join(read_ledger(spark, ledger), "blob").select("path.*", "found")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the base spans."""
    versions = shared.documents(spark, folder).select("doc_id", "text")
    return shared.span_report(scan_versions(versions, scratch_path(spark, "secret-ledger")), BASE_KINDS)

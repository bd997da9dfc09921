"""Secrets in every version of every document, scanned once per content.

Texts are addressed by their SHA-256.  A ledger table remembers which contents were scanned under
which rule version, with what was found; a run scans only contents the ledger lacks and adds them.
Findings join back to every path (document) that holds the content now or held it before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shared import written
from changeflow.sources.tables import read_table

_FLAGS = re.ASCII
#: Up to the END line, if one comes before the next BEGIN line; else header lines and what looks like a key's body.
_PRIVATE_KEY = re.compile(r"""-----BEGIN\ [A-Z ]*PRIVATE\ KEY(?:\ BLOCK)?-----
    (?: (?:[^-]++|-(?!----(?:BEGIN|END)\ ))*+ -----END\ [A-Z ]*PRIVATE\ KEY(?:\ BLOCK)?-----
      | (?:(?:\s|\\[nr])*[A-Za-z][A-Za-z0-9-]*:\ (?:[^\n\\]|\\(?![nr]))*+)*+ (?:[A-Za-z0-9+/=\s]|\\[nr])*+ )""", _FLAGS | re.VERBOSE)
#: Kind: pattern, and how long a match (or its second group) must be.  The first three come first in ties.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          _FLAGS | re.IGNORECASE), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+", _FLAGS), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}", _FLAGS), 24),
    "private_key": (_PRIVATE_KEY, 0),
    "github": (re.compile(r"\bgh[opsur]_[A-Za-z0-9]{36,}", _FLAGS), 0),
    "slack": (re.compile(r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}", _FLAGS), 0),
}
KINDS = tuple(RULES)
#: Changes with the rules, so that a changed rule scans everything again.
RULE_VERSION = sha256(repr([(k, p.pattern, p.flags, n) for k, (p, n) in RULES.items()]).encode()).hexdigest()[:16]
LEDGER = "blob binary, rules string, findings array<struct<start: int, kind: int, end: int>>"


def secrets_in(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each match, in order; positions in characters, end exclusive."""
    found = []
    for kind, (pattern, least) in enumerate(RULES.values()):
        if kind == 0 and ":" not in text and "=" not in text:
            continue
        for m in pattern.finditer(text):
            if len(m[2] if kind == 0 else m[0]) >= least:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("start", "kind", "end"), s)) for s in secrets_in(text.as_py())] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([RULE_VERSION] * len(found), pa.string()),
                                          pa.array(found, kind)], names=["blob", "rules", "findings"])


def scan_unseen(texts: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows (``blob, rules, findings``) of the contents in ``texts`` that ``ledger`` lacks.

    Only contents without a row for the current rules are read; each is scanned once however many
    rows hold it.  Append the result to the ledger to make the next run incremental.
    """
    blobs = texts.select(F.unhex(F.sha2("text", 256)).alias("blob"), "text").where("text is not null")
    if ledger is not None:
        seen = ledger.where(F.col("rules") == RULE_VERSION).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    return blobs.dropDuplicates(["blob"]).mapInArrow(_scanned, LEDGER)


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The columns of ``docs`` and ``findings`` (array of ``start, kind, end``), one row per row of ``docs``.

    NULL and empty texts have no findings.  ``kind`` counts the rules in their order.  A column
    ``findings`` that is there already is replaced.
    """
    new = written(scan_unseen(docs, ledger), "secrets")
    known = new if ledger is None else new.unionByName(
        ledger.where(F.col("rules") == RULE_VERSION).dropDuplicates(["blob"]))
    known = known.where("size(findings) > 0").select("blob", "findings")
    rows = docs.drop("findings").select(F.struct("*").alias("row"), F.unhex(F.sha2("text", 256)).alias("blob"))
    return rows.join(known, "blob", "left").select(
        "row.*", F.coalesce("findings", F.array().cast(known.schema["findings"].dataType)).alias("findings"))


def scan_versions(versions: DataFrame, folder: str) -> DataFrame:
    """Record this run's ``versions`` (``path``, ``text``) in ``folder`` and return what is known of all paths.

    ``<folder>/ledger`` keeps the findings of every content under every version of the rules, and
    ``<folder>/paths`` which path has held which content, and since which run.  Only contents that the
    ledger lacks for the current rules are scanned, so texts are not needed again unless the rules change.
    Returned are ``path, blob, first_seen, current`` (whether this run's versions hold it) and ``findings``
    for each content with secrets that a path holds or has held.  A content that is gone and was only scanned
    under older rules keeps those findings.  NULL texts are no versions.
    A run that failed half-way is simply run again: what it recorded is not recorded twice.
    """
    spark = versions.sparkSession

    def stored(name: str, schema: str) -> DataFrame:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
        return spark.read.schema(schema).parquet(f"{folder}/{name}") if there else spark.createDataFrame([], schema)

    versions = versions.where("text is not null").select("path", "text")
    scan_unseen(versions, stored("ledger", LEDGER)).write.mode("append").parquet(f"{folder}/ledger")

    schema = f"path {versions.schema['path'].dataType.simpleString()}, blob binary, first_seen timestamp"
    now = written(versions.select("path", F.unhex(F.sha2("text", 256)).alias("blob")).distinct(), "versions")
    same = ["path", "blob"]
    now.join(stored("paths", schema).select(*same), same, "left_anti").withColumn("first_seen", F.current_timestamp()) \
        .write.mode("append").parquet(f"{folder}/paths")
    found = (stored("ledger", LEDGER).groupBy("blob")
             .agg(F.max_by("findings", F.col("rules") == RULE_VERSION).alias("findings")).where("size(findings) > 0"))
    return (stored("paths", schema).join(found.select("blob", "findings"), "blob")
            .join(now.withColumn("current", F.lit(True)), same, "left")
            .select("path", "blob", "first_seen", F.coalesce("current", F.lit(False)).alias("current"), "findings"))


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch covered by ``findings`` (sorted by start) replaced by ``mark``."""
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        before = F.when(span["start"] >= done["at"], F.concat(
            F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.concat(done["text"], before).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    whole = F.aggregate(findings, state, step, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, whole).otherwise(text)


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in all documents: counts by base kind, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    new = written(scan_unseen(docs), "secrets").where("size(findings) > 0").select("blob", "findings")
    rows = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("blob")).join(new, "blob", "left")
    findings = F.coalesce("findings", F.array().cast(new.schema["findings"].dataType))
    names = F.array(*map(F.lit, KINDS))

    def spans(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(findings, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return rows.select("doc_id", *map(count, range(3)),
                       F.sha2(spans(F.filter(findings, lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                       spans(findings).alias("spans"))

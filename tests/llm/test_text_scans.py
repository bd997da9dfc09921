"""Benchmark passages, secrets and licenses in small made-up texts."""

from hashlib import sha256

from pyspark.sql import functions as F

from changeflow.llm import secret_scan
from changeflow.llm.decontamination import benchmark_passages, without_benchmark_passages
from changeflow.llm.licenses import NOTICES, license_report
from changeflow.llm.secret_scan import KINDS, find_secrets, redacted, scan_unseen, secrets_in

ITEM = "one two three four five six seven eight nine ten eleven twelve"


def test_benchmark_passages(spark):
    docs = [(1, f"start {ITEM.upper()} end"), (2, "one two three four five six seven eight nine"), (3, None), (4, ""),
            (5, "say short-item, say short item"), (6, "two three, four five six seven eight nine ten eleven! " * 2), (None, ITEM)]
    docs = spark.createDataFrame([(*d, "x") for d in docs + docs[:1]], "doc_id long, text string, items string")
    items = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, "Short item"), (9, ""), (10, None), (None, "start")],
                                  "item_id long, text string")
    want = sorted([(1, 14, [(1, 13)], [7]), (1, 14, [(1, 13)], [7]), (2, 9, [], []), (3, 0, [], []), (4, 0, [], []),
                   (5, 6, [(1, 3), (4, 6)], [8]), (6, 20, [(0, 20)], [7]), (None, 12, [(0, 12)], [7])], key=str)
    for block in (100, 1):  # all items at once, and one block after another
        got = benchmark_passages(docs, items, block=block).collect()
        assert sorted([(r[0], r[1], [tuple(s) for s in r[2]], r[3]) for r in got], key=str) == want
        clean = without_benchmark_passages(docs, items, block=block)
        assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 3, 4}
    assert benchmark_passages(docs, items.limit(0)).where("size(spans) > 0").count() == 0
    assert benchmark_passages(docs.limit(0), items).count() == 0


# Made-up credentials.
SECRET = 'é PassWord : "abc123" and AKIA' + "Q" * 16 + " 0123456789abcdef01234567 token=short"


def test_secrets_once_per_content(spark):
    docs = spark.createDataFrame([(1, SECRET), (2, SECRET), (3, None), (4, ""), (5, "token=abc")], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_secrets(docs).collect()}
    kinds = [(KINDS[s.kind], SECRET[s.start: s.end]) for s in rows[1].findings]
    assert kinds == [("assign", 'PassWord : "abc123'), ("access", "AKIA" + "Q" * 16), ("hex", "0123456789abcdef01234567")]
    assert rows[2].findings == rows[1].findings and not any(rows[i].findings for i in (3, 4, 5))
    ledger = scan_unseen(docs)
    assert ledger.count() == 3
    later = docs.unionByName(spark.createDataFrame([(6, "new text")], docs.schema))
    assert scan_unseen(later, ledger).count() == 1
    assert find_secrets(later, ledger).where("size(findings) > 0").count() == 2


def test_later_runs_scan_only_new_contents(spark, scratch):
    def run(*rows):
        found = secret_scan.scan_versions(spark.createDataFrame(rows, "path string, text string"), scratch)
        return {(r.path, r.current, len(r.findings)) for r in found.collect()}

    def scanned():
        return spark.read.parquet(f"{scratch}/ledger").count()

    # A content that older rules found clean is scanned again.
    old = spark.createDataFrame([(sha256(SECRET.encode()).digest(), "older rules", [])], secret_scan.LEDGER)
    old.write.parquet(f"{scratch}/ledger")
    assert run(("a", SECRET), ("b", SECRET), ("c", "clean"), ("d", None)) == {("a", True, 3), ("b", True, 3)} and scanned() == 3
    # a was cleaned, b was deleted, and e is a copy of what a held.
    later = ("a", "clean"), ("c", "token=abcdef"), ("e", SECRET)
    want = {("a", False, 3), ("b", False, 3), ("c", True, 1), ("e", True, 3)}
    assert run(*later) == want and scanned() == 4
    assert run(*later) == want and scanned() == 4


def test_private_keys_are_found_whole():
    body = "MIIEow/IBAAKCAQEA+\nq83vEjRWeJA=\n"  # made up, like all keys here
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"

    def found(text):
        return [text[a:b] for a, kind, b in secrets_in(text) if KINDS[kind] == "private_key"]

    for label, head in (("RSA PRIVATE KEY", headers), ("PRIVATE KEY", ""), ("PGP PRIVATE KEY BLOCK", "Version: 1 (a-b)\n\n")):
        begin, end = f"-----BEGIN {label}-----", f"-----END {label}-----"
        whole = f"{begin}\n{head}{body}{end}"
        assert found(f"a {whole} b {whole}, c") == [whole, whole]
        assert found(f"a {whole} b".replace("\n", "\\n")) == [whole.replace("\n", "\\n")]
        cut = f"{begin}\n{head}{body}"  # no END line of its own
        assert found(f"{cut}-- b {whole}") == [cut, whole]
        assert found(f"{cut}. b".replace("\n", "\\n")) == [cut.replace("\n", "\\n")]
        assert found(f"{cut}. -----BEGIN CERTIFICATE-----\n{body}-----END CERTIFICATE-----") == [cut]


def test_redaction_covers_overlapping_spans(spark):
    rows = spark.sql("select 'ab secret=12 cd' as text, array(named_struct('start', 3, 'kind', 0, 'end', 12), "
                     "named_struct('start', 10, 'kind', 2, 'end', 12)) as findings")
    assert rows.select(redacted(F.col("text"), F.col("findings"))).first()[0] == "ab [secret] cd"


def test_licenses(spark):
    notice = "Redistribution and use, in source and BINARY forms with or without any modification are permitted"
    gpl = next(text for text, label in NOTICES.items() if label == "gpl").split()
    backwards = " ".join(f"{one} {two} filler" for one, two in reversed(list(zip(gpl, gpl[1:]))))
    docs = [(1, "The MIT License. mit-license! GNU General Public License"), (2, notice), (3, None), (4, "mit"), (5, backwards),
            (6, f"{notice} filler " * 2000), (7, ""),
            (None, "Apache License"), (1, "Apache License"), (1, "Apache License")]
    got = license_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted([tuple(r)[:-1] for r in got], key=str) == sorted([
        (1, 9, 3, 1, 6, "gpl,mit", "gpl,mit"), (2, 15, 0, None, None, "", "bsd"), (3, 0, 0, None, None, "", ""),
        (4, 1, 0, None, None, "", ""), (5, 3 * (len(gpl) - 1), 0, None, None, "", ""),
        (6, 32_000, 0, None, None, "", "bsd"), (7, 0, 0, None, None, "", ""), (None, 2, 1, 0, 0, "apache", "apache"),
        (1, 2, 1, 0, 0, "apache", "apache"), (1, 2, 1, 0, 0, "apache", "apache")], key=str)
    assert all(0 <= r.score <= 1 for r in got)

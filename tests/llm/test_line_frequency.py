"""Rules on lines and passages, against a slow version in plain Python on made-up texts."""

import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from changeflow.llm.line_frequency import document_quality_rules, rate_documents, repeated_words


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _covered(words):
    runs = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    return len({i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(5)})


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40))
def test_repeated_words(words):
    assert repeated_words(words) == _covered(words)


def _normal(line):
    line = re.sub("[A-Z]", lambda c: c[0].lower(), " ".join(_words(line)))
    return re.sub("[0-9]", "0", line)


def _expected(docs, most):
    seen = Counter((host, line) for _, text, host in docs for line in {_normal(x) for x in (text or "").split("\n")} - {""})
    out = []
    for doc_id, text, host in docs:
        words, lines = _words(text), (text or "").split("\n")
        full = [x for x in lines if _words(x)]
        common = [x for x in full if seen[host, _normal(x)] > most]
        left = len(words) - sum(len(_words(x)) for x in common)
        failed = len(words) < 10 or 100 * _covered(words) > 20 * len(words)
        rest = "\n".join(x for x in lines if x not in common) if text is not None else None
        out.append((doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                    len(full) - len(set(full)), _covered(words), failed,
                    not failed and left >= 10 and 2 * left >= len(words), rest))
    return sorted(out, key=repr)


def test_lines_of_a_host(spark, scratch):
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice(["Über", "the", "cat", "sat", "on", "mat", "7"]) + str(rng.randrange(999)) for _ in range(n))

    footer = "Copyright 2023 by Nobody  & all of their friends at home"
    docs = [(i, f"{prose(8 + i)}\n{footer.replace('2023', str(2000 + i))}\n", "a" if i % 7 else None) for i in range(30)]
    docs += [(100, footer, "b"), (100, footer, "b"), (None, f"{prose(30)}\n\n \t\n{footer.upper()}", "a"), (101, None, "a"), (102, "", None),
             (103, "\x0b \n", "c"), (104, "same old line of text\n" * 9, "c"), (105, prose(150_000).replace("7", "\n"), "c")]
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, source string, line int, row int")
    got = rate_documents(table, keep_text=True, most_documents=4).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "text")
    want = _expected(docs, 4)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert {True, False} == {r[7] for r in want if not r[6]}  # some are rejected for their common lines alone
    table.write.parquet(f"{scratch}/documents.parquet")
    assert document_quality_rules(spark, scratch).count() == len(docs)
    assert rate_documents(table.limit(0)).count() == 0

"""Collocations against counting every phrase in plain Python, on made-up texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from changeflow.llm.collocations import collocations, document_collocations, phrase_counts


def _counts(docs):
    f, n = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i: i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    return f, n


def _best(docs, least, most):
    f, n = _counts(docs)
    phrases = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= least}
    rows = []
    for (lang, words), a in phrases.items():
        inside = any(lang == other and len(longer) > len(words) and 100 * b >= 80 * a
                     and any(longer[i: i + len(words)] == words for i in range(len(longer)))
                     for (other, longer), b in phrases.items())
        if not inside:
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    rows.sort()
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in rows:
        rank[lang] += 1
        if rank[lang] <= most:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return out


def _texts(rng, n):
    words = ["New", "york", "city", "é", "𝒳", "the", "of", "a", "\x00", "new\x85"]
    fixed = ["new York city hall", "the The the", "of the É", "a b,c d"]
    return [("".join(rng.choice([*words, rng.choice(fixed)]) + rng.choice([" ", "  ", "\t", " ", ", ", "\n", "\x0b"])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "en", "de", None])) for _ in range(n)]


def test_collocations(spark, scratch):
    docs = _texts(random.Random(3), 150) + [(None, "en"), ("", "en"), ("lonely", "xx"), ("long text " * 200_000, "fr")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, n long, part string").repartition(5)
    for bits in (16, 27):  # a crowded bitmap changes no result
        got = collocations(table, least=5, most=40, bitmap_bits=bits)
        assert sorted(map(tuple, got.collect())) == _best(docs, 5, 40)
    table.write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, document_collocations(spark, scratch).collect())) == _best(docs, 30, 2000)
    assert collocations(table.limit(0)).count() == 0


def test_counts_of_words_and_phrases(spark):
    docs = _texts(random.Random(4), 60)
    table = spark.createDataFrame(docs, "text string, lang string").select("text", F.coalesce("lang", F.lit("und")).alias("part"))
    got = {(r.part, r.phrase): r.n for r in phrase_counts(table, least=3).collect()}
    f, n = _counts(docs)
    want = {(lang, " ".join(words)): c for (lang, words), c in f.items() if c >= 3}
    assert got == want | {(lang, None): c for lang, c in n.items()}

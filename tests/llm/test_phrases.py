"""Collocations against counts in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import phrases, queries
from tests.conftest import data_dir


def expected(rows, least=10, most=2_000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for length in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    result = []
    for lang, f in counts.items():
        longer = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for inner in (phrase[:2], phrase[1:]):
                    longer[inner] = max(longer[inner], a)
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * longer[phrase] < 50 * a:
                score, k = min((10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        result += [(lang, rank + 1, p.decode(), -a, l, r, totals[lang], -s)
                   for rank, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(result)


def plain(found):
    return sorted((r.lang, r["rank"], " ".join(r.words), r.a, r.l, r.r, r.n, r.score) for r in found.collect())


@pytest.mark.parametrize("task_bytes, small", [(12 << 20, 2_000), (2_000, 2_000), (500, 3)])
def test_all_phrases_whatever_the_tasks(spark, monkeypatch, task_bytes, small):
    """Small tasks cut through frequent words and pairs, whose counts are then added up."""
    monkeypatch.setattr(phrases, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(phrases, "SMALL", small)
    rng = random.Random(1)
    vocabulary = ["The", "of", "the", "Élan", "new", "york", "city", "a b", "x" * 300, "\x01", "und"]
    rows = [("".join(rng.choice(vocabulary[:rng.randrange(2, 12)]) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ". "])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(400)]
    rows += [("of the of the of the", "en")] * 60 + [(None, "en"), ("", None), (" \t\n", "fr"), ("one", "it")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int").repartition(3)
    assert plain(phrases.find_collocations(docs)) == expected(rows)
    assert plain(phrases.find_collocations(docs, most=5)) == expected(rows, most=5)


def test_sort_finds_every_frequent_beginning():
    rng = np.random.default_rng(2)
    words = [np.sort(rng.zipf(1.5, 5_000) % 50 + 1), rng.zipf(1.5, 5_000) % 50 + 1]
    counts = rng.integers(1, 4, 5_000)
    totals = Counter()
    for first, second, n in zip(*words, counts):
        totals[first,] += n
        totals[first, second] += n
    found = {tuple(w[at] for w in words[:length]): n for at, length, n in phrases.equal_parts(words, counts, 10)}
    assert found == {phrase: n for phrase, n in totals.items() if n >= 10}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.find_collocations(docs).count() == 0


def test_report_over_the_document_table(spark):
    root = data_dir("sf0.001")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, queries.collocations(spark, root).collect())) == expected(rows)

"""The reports over a documents table, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from fractions import Fraction

from marquee.llm import licenses, queries

SCHEMA = "doc_id long, text string, lang string, source string"


def report(spark, folder, rows, query):
    """The query's rows by document, over a table of these documents."""
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = query(spark, folder).collect()
    assert len(found) == len(rows)
    return {row["doc_id"]: row for row in found}


def test_secret_report_equals_matching_each_pattern(spark, scratch_dir):
    # All credentials here are made up from random pieces.
    pick = random.Random(4)
    pieces = ["password", "PassWd", "secret", "TOKEN", "api_key", "apikey", "AKIA", "AKIAQWERTYUIOP12", "0123456789abcdef" * 2,
              "'", '"', " ", "  ", ":", "=", "\t", "\n", "é", "😀", "a-b.c", "hunter2", "longer/value+1", "Z9", "f" * 31]
    rows = [(n, "".join(pick.choices(pieces, k=pick.randint(0, 40))), None, f"s{n % 3}") for n in range(400)]
    rows += [(400, None, None, None), (401, "", None, "s1")]
    patterns = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
                "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    found = report(spark, scratch_dir, rows, queries.document_secrets)
    for n, text, *_ in rows:
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert found[n]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert [s for s in found[n]["spans"].split(",") if s and not s.startswith("opaque")] == listed
        assert [found[n][f"n_{kind}"] for kind in patterns] == [sum(s[3] == kind for s in spans) for kind in patterns]
    assert sum(row["n_assign"] for row in found.values()) > 50


def test_languages_are_told_without_the_labels_of_held_out_documents(spark, scratch_dir):
    pick = random.Random(8)
    # Made-up languages of the same letters, with words of their own.
    words = {lang: ["".join(pick.choices("aeioulmnrst", k=pick.randint(2, 7))) for _ in range(150)] for lang in ("xa", "xb", "xc")}
    rows, truth = [], {}
    for n in range(300):
        lang = pick.choice(sorted(words))
        truth[n] = lang
        held_out = zlib.crc32(str(n).encode()) % 3 == 1
        rows.append((n, " ".join(pick.choices(words[lang], k=pick.randint(15, 60))), "wrong" if held_out else lang, "s"))
    rows += [(300, None, "xa", "s"), (301, "12 !", "xb", None)]
    found = report(spark, scratch_dir, rows, queries.document_languages)
    held = [n for n in truth if found[n]["held_out"]]
    assert held == [n for n in truth if zlib.crc32(str(n).encode()) % 3 == 1]
    assert sum(found[n]["lang_pred"] == truth[n] for n in held) >= 0.95 * len(held)
    assert all(0 <= row["score"] <= 1 for row in found.values())
    assert found[300]["lang_pred"] == found[301]["lang_pred"] == "und"


def shared_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    """150% of all words by weights 5, 2, 1; no source above twice its size."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(order)}
    targets: dict[str | None, Fraction] = {}
    left = Fraction(3 * sum(sizes.values()), 2)
    while True:
        free = [source for source in order if source not in targets]
        total = sum(weights[source] for source in free)
        full = [source for source in free if left * weights[source] / total > 2 * sizes[source]]
        if not full:
            return targets | {source: left * weights[source] / total for source in free}
        for source in full:
            targets[source] = Fraction(2 * sizes[source])
            left -= targets[source]


def test_mix_report_meets_targets_worked_out_apart(spark, scratch_dir):
    pick = random.Random(6)
    # The first source is small, so that its share goes to the others.
    sources = ["B"] * 10 + ["a"] * 60 + ["é"] * 150 + ["z"] * 80 + [None] * 50
    rows = [(n, "w " * pick.randint(0, 40), None, source) for n, source in enumerate(sources)] + [(999, None, None, "a")]
    sizes: dict[str | None, int] = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = shared_targets(sizes)
    assert targets["B"] == 2 * sizes["B"]
    found = report(spark, scratch_dir, rows, queries.document_mix)
    for n, text, _, source in rows:
        assert found[n]["size"] == len((text or "").split()) and found[n]["source_size"] == sizes[source]
        assert abs(found[n]["target"] - float(targets[source])) < 1e-6
        assert found[n]["taken"] <= 2 * found[n]["size"]
    for source, target in targets.items():
        assert abs(sum(found[n]["taken"] for n, _, _, of in rows if of == source) - target) <= 40


def shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))}


def test_altered_licence_notices_are_found(spark, scratch_dir):
    pick = random.Random(9)
    filler = lambda n: " ".join("".join(pick.choices("bdfgkp", k=5)) for _ in range(n))
    notices = [(name, body) for name, bodies in licenses.NOTICES.items() for body in bodies if len(body.split()) >= 12]
    rows, texts = [], {}
    for n in range(6 * len(notices)):
        # One word outside the braces is changed.
        words = re.findall(r"\{[^}]*\}\S*|\S+", notices[n % len(notices)][1])
        at = pick.choice([k for k, word in enumerate(words) if "{" not in word])
        words[at] = "altered"
        texts[n] = f"{filler(30)} {' '.join(words)} {filler(30)}".replace("{", "").replace("}", "")
        rows.append((n, texts[n], None, "s"))
    found = report(spark, scratch_dir, rows, queries.document_licenses)
    due = met = 0
    for n, text in texts.items():
        name, body = notices[n % len(notices)]
        own = shingles(body)
        names = {found_["license"] for found_ in found[n]["licenses"]}
        share = len(own & shingles(text)) / len(own)
        due += share >= 0.8
        met += share >= 0.8 and name in names
        for other in names:
            assert any(len(shingles(b) & shingles(text)) >= 0.8 * len(shingles(b)) for b in licenses.NOTICES[other])
    assert due > 50 and met >= 0.95 * due, (met, due)


def test_words_before_many_tag_lines_are_counted(spark, scratch_dir):
    lines = [f"é_{n} // SPDX-License-Identifier: {'MIT' if n < 3000 else 'ISC'}" for n in range(4000)]
    rows = [(1, "\n".join(lines), None, "s"), (2, "\n".join(lines), None, "s"), (3, "xSPDX-License-Identifier: MIT", None, "s")]
    found = report(spark, scratch_dir, rows, queries.document_licenses)
    # Each line has six words, and two stand before its tag.
    assert [(m["license"], m["word"]) for m in found[1]["licenses"]] == [("ISC", 3000 * 6 + 2), ("MIT", 2)]
    assert found[1]["licenses"] == found[2]["licenses"] and found[3]["n_licenses"] == 0

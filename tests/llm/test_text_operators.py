"""Training-text operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from marquee.llm import blocks, bpe, exact, jaccard, language, licenses, mixing, parsing, passages, secrets, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The clashing names are columns that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, block int, id string, words string"


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages, blanks, nulls and a long text."""
    pick = random.Random(7)
    vocabulary = ["".join(pick.choices("abcdeinorst", k=pick.randint(2, 8))) for _ in range(400)]
    write = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, body = write(60), write(200)
    edited = body.split(" ")
    edited[100] = "changed"
    texts = [None, "", " \n\t ", "one", "one", body, body.replace(" ", "\n", 3), " ".join(edited), write(3000) + " é€😀"]
    texts += [f"{write(40)} {passage} {write(40)}" for _ in range(6)]
    return texts + [f"{passage} {passage}", "ab" * 200, "ab" * 150, *[write(pick.randint(1, 80)) for _ in range(30)]]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 4}" if i % 5 else None, 1, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_tokens_equal_those_of_merging_by_rank(docs, none, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = rows_by_id(bpe.encode_documents(docs))
    for i, text in texts.items():
        assert found[i]["ids"] == known.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    assert bpe.encode_documents(none).count() == 0


def test_secrets_are_placed_and_widely_copied_values_told_apart(spark):
    # All credentials here are made up.
    shared, own, opaque = "token='example-value-1'", "é Secret = abcd1234efgh", "Zk3" * 12
    rows = [(1, shared, None, "a", 0, "", ""), (2, shared, None, "b", 0, "", ""), (3, own, None, None, 0, "", ""),
            (4, opaque, None, "a", 0, "", ""), (5, None, None, "a", 0, "", ""), (6, "token=token: abcdefgh", None, "a", 0, "", "")]
    found = rows_by_id(secrets.secret_report(secrets.find_secrets(spark.createDataFrame(rows, SCHEMA))))
    assert [found[i]["spans"] for i in range(1, 7)] == ["assign:0:22", "assign:0:22", "assign:2:23", "opaque:0:36", "", ""]
    assert [found[i]["n_single_owner"] for i in range(1, 5)] == [0, 0, 1, 1]
    assert found[5]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_opaque_secrets_are_hidden_only_when_widely_copied(spark):
    # All credentials here are made up.
    copied, wide = "Zk3" * 12, "Qy7" * 12
    rows = [(n, f"see {copied}", None, f"s{n}", 0, "", "") for n in range(6)]
    rows += [(10 + n, f"text {n} {wide}", None, f"s{n}", 0, "", "") for n in range(6)]
    found = rows_by_id(secrets.secret_report(secrets.find_secrets(spark.createDataFrame(rows, SCHEMA))))
    assert [found[n]["spans"] for n in range(6)] == ["opaque:4:40"] * 6
    assert [found[10 + n]["spans"] for n in range(6)] == [""] * 6


def test_languages_are_learnt_and_mixtures_seen(spark, none):
    pick = random.Random(3)
    write = lambda letters, n: " ".join("".join(pick.choices(letters, k=5)) for _ in range(n))
    rows = [(i, write("abcde" if i % 2 else "vwxyz", 40), "one" if i % 2 else "two", "", 0, "", "") for i in range(60)]
    model = language.learn_languages(spark.createDataFrame(rows, SCHEMA))
    asked = [(1, write("abcde", 30), None), (2, write("vwxyz", 30), None), (3, None, None), (4, "12 !", None),
             (5, write("abcde", 30) + " " + write("vwxyz", 60), None)]
    found = rows_by_id(language.predict_languages(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model))
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["one", "two", "und", "und", "two"]
    assert set(found[5]["shares"]) == {"one", "two"} and abs(found[5]["score"] - 2 / 3) < 0.1
    assert language.predict_languages(none, language.learn_languages(none)).count() == 0


def test_similar_documents_equal_comparing_all_pairs(docs, none, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    found = rows_by_id(jaccard.similar_documents(docs))
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(s) for i, s in links.items()}
    assert all(found[i]["component_id"] == found[j]["component_id"] for i in links for j in links[i])
    assert jaccard.similar_documents(none).count() == 0


def test_similar_vectors_leave_odd_ones_alone(spark):
    base = np.random.default_rng(1).standard_normal((40, 16))
    near = [(100 + n, [float(x) for x in v + 0.01], 1) for n, v in enumerate(base)]
    rows = [(n, [float(x) for x in v], 1) for n, v in enumerate(base)] + near
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None),
             (204, rows[0][1], 2), (205, rows[0][1], 1), (206, [1.0, None], 1)]
    found = rows_by_id(vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert len(found) == len(rows)
    assert all(found[n]["component_id"] == found[100 + n]["component_id"] == n for n in range(40))
    assert found[0]["n_links"] == 2 and all(found[n]["n_links"] == 0 for n in (200, 201, 202, 203, 204, 206))


def test_similar_vectors_are_found_in_a_large_group_of_near_copies(spark):
    pick = np.random.default_rng(5)
    base = pick.standard_normal((3000, 64))
    base[:1000] = base[0] + 0.13 * pick.standard_normal((1000, 64))
    units = base / np.linalg.norm(base, axis=1, keepdims=True)
    links = (units @ units.T >= 0.98).sum(axis=1) - 1
    rows = [(n, v.tolist(), 1) for n, v in enumerate(base)]
    found = rows_by_id(vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert links.sum() > 100_000
    assert sum(r["n_links"] for r in found.values()) >= 0.99 * links.sum()
    assert all(found[n]["n_links"] <= links[n] for n in found)


def test_repeated_strings_equal_looking_up_every_window(docs, none, texts):
    first: dict[bytes, int] = {}
    found = rows_by_id(parsing.repeated_strings(docs))
    for i, text in texts.items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for n in range(len(data) - 49):
            if first.setdefault(data[n:n + 50], i) < i:
                gone[n:n + 50] = [True] * 50
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert found[i]["n_bytes"] == len(data)
    assert parsing.repeated_strings(none).count() == 0


def test_strings_at_the_edges_of_a_common_passage_are_spread_over_tasks(spark, monkeypatch):
    pick = random.Random(11)
    write = lambda n: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage, least = write(200), parsing.least_by_group

    def watched(groups, values, order):
        assert len(groups) < 15_000, "too many strings in one task"
        return least(groups, values, order)

    monkeypatch.setattr(parsing, "least_by_group", watched)
    monkeypatch.setattr(parsing, "OWNER_BYTES", 40_000)
    monkeypatch.setattr(parsing, "BLOCK_BYTES", 100_000)
    texts = {i: write(60) + passage + write(60) for i in range(1500)}
    found = rows_by_id(parsing.repeated_strings(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    first: dict[str, int] = {}
    for i, text in texts.items():
        gone = [False] * len(text)
        for n in range(len(text) - 49):
            if first.setdefault(text[n:n + 50], i) < i:
                gone[n:n + 50] = [True] * 50
        assert found[i]["kept"].decode() == "".join(c for c, g in zip(text, gone) if not g)


def test_repeated_passages_equal_looking_up_every_window(docs, none, texts, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_BYTES", 5_000)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 4_000)
    seen = set()
    found = rows_by_id(passages.repeated_passages(docs))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for n in range(len(words) - 19):
            if (window := tuple(words[n:n + 20])) in seen:
                gone[n:n + 20] = [True] * 20
            seen.add(window)
        assert found[i]["kept"] == " ".join(w for w, g in zip(words, gone) if not g)
    assert passages.repeated_passages(none).count() == 0


def test_suffixes_with_common_prefixes_are_cut_to_the_size_of_a_group(spark, monkeypatch):
    pick, least = random.Random(2), passages.least_by_group

    def watched(groups, values, order):
        assert len(groups) < 5_000, "too many suffixes in one task"
        return least(groups, values, order)

    monkeypatch.setattr(passages, "least_by_group", watched)
    monkeypatch.setattr(passages, "LARGE_SHARE", 1 / 4)
    monkeypatch.setattr(passages, "GROUP_BYTES", 8_000)
    # Six words only, so each begins a sixth of the 40,000 suffixes.
    texts = {i: " ".join(pick.choices("abcdef", k=60)) for i in range(1000)}
    texts[1000] = texts[3] + " " + texts[5]
    found = rows_by_id(passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert [i for i, r in found.items() if r["spans"]] == [1000] and found[1000]["kept"] == ""


def test_chance_matches_of_one_fingerprint_are_told_apart():
    numbers, order = blocks.equal_rows(np.array([1, 2, 1, 2]), np.array([7, 7, 7, 5]))
    assert numbers[0] == numbers[2] and len(set(numbers.tolist())) == 3
    assert (np.diff(numbers[order]) >= 0).all()


def test_mix_comes_near_its_targets_and_repeats_itself(docs, none, texts):
    first, again = rows_by_id(mixing.fair_queue(docs)), rows_by_id(mixing.fair_queue(docs.repartition(5)))
    assert {i: r["taken"] for i, r in first.items()} == {i: r["taken"] for i, r in again.items()}
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {i: r["size"] for i, r in first.items()} == sizes
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in first.values())
    for source in {i % 4 if i % 5 else None for i in texts}:
        own = [r for i, r in first.items() if (i % 4 if i % 5 else None) == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
    assert mixing.fair_queue(none).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r["finish_times"]) for r in first.values())


def test_licences_are_found_inside_texts(spark):
    rows = [(1, "some words before. Released under the MIT License. And after."), (2, "The license of the institute"),
            (3, None), (4, "x " * 30 + licenses.NOTICES["Apache-2.0"][1].replace("compliance", "agreement") + " y" * 30)]
    found = rows_by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [[m["license"] for m in found[i]["licenses"]] for i in range(1, 5)] == [["MIT"], [], [], ["Apache-2.0"]]


def test_licences_are_told_apart_by_name_and_version(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = licenses.NOTICES["BSD-2-Clause"][0]
    cases = [
        ("Licensed under the GNU General Public License, version 2.", ["GPL-2.0"]), (gnu.format("General", 2), ["GPL-2.0"]),
        (gnu.format("General", 3), ["GPL-3.0"]), (gnu.format("Affero General", 3), ["AGPL-3.0"]),
        (gnu.format("Lesser General", 2.1), ["LGPL-2.1"]), (bsd, ["BSD-2-Clause"]),
        (bsd.replace("THIS SOFTWARE", "3. Neither the name of the holder " + licenses.NOTICES["BSD-3-Clause"][1] + ". THIS SOFTWARE"),
         ["BSD-3-Clause"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("// SPDX-License-Identifier: (EUPL-1.2 OR GPL-2.0-only WITH Classpath-exception-2.0)\nint x;", ["EUPL-1.2", "GPL-2.0"]),
        ("SPDX-License-Identifier: MIT", ["MIT"])]
    found = rows_by_id(licenses.find_licenses(spark.createDataFrame([(n, t) for n, (t, _) in enumerate(cases)], "doc_id long, text string")))
    assert [[m["license"] for m in found[n]["licenses"]] for n in range(len(cases))] == [names for _, names in cases]


def test_exact_copies_keep_the_longest_text(docs, none, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault("".join(WORD.findall(text or "")), []).append(i)
    found = rows_by_id(exact.exact_duplicates(docs))
    for plain, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (keep, len(ids), i == keep)
            assert found[i]["text_sha256"] == hashlib.sha256(plain.encode()).hexdigest()
    assert exact.exact_duplicates(none).count() == 0


@pytest.mark.parametrize("values", [[0], [5], [0, 1, 2, 1 << 63, (1 << 64) - 1], list(range(0, 10**6, 997))])
def test_golomb_codes_come_back(values):
    numbers = np.array(values, np.uint64)
    assert (exact.golomb_decode(len(numbers), *exact.golomb_encode(numbers)) == numbers).all()

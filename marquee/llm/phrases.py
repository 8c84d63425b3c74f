"""Find phrases whose words belong together, by multikey quicksort.

Every word starts a suffix of its document, cut after the longest phrase.
Suffixes are routed by their leading words, so that a phrase's occurrences meet
in one task, and each task sorts pointers to its suffixes word by word. A step
of the sort splits pointers three ways around one word: those with a smaller,
an equal or a greater word. The equal ones all begin with the same phrase, and
their number is its frequency. They are sorted on by their next word; parts with
too few pointers hold no frequent phrase and are left as they are.

Routing cuts the range of suffix keys into shares of equal weight, found from a
sample. A key begins with the first word's hash, then the second's, so a very
frequent word spreads over several tasks. Phrases that lie across a cut are
counted in parts and added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.fingerprints import Texts, slices
from marquee.session import ship_package, work_dir

WORDS = 3
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
# Text bytes whose suffixes one task sorts; about two million suffixes.
TASK_BYTES = 12 << 20
# Suffixes looked at to find the cuts, for each task and at most.
SAMPLED, MOST_SAMPLED = 2_000, 1_000_000
# Parts of the sort up to this size are finished by an ordinary sort.
SMALL = 2_000
# Key bits of the first, second and third word.
KEY_BITS = (30, 18, 16)

_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
_SEPARATES = _ENDS_PIECE | np.isin(np.arange(256), list(BLANKS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SUFFIXES = pa.schema([("lang", pa.string()), ("task", pa.int32()), ("suffixes", pa.string()), ("counts", pa.binary()),
                      ("split", pa.binary())])
FOUND = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.int64())])


class Suffixes:
    """The suffixes of a batch of texts: ``vocabulary``, and for each word its
    place in the vocabulary and those of the words after it in the same piece
    (0 where the piece has ended; real words count from 1)."""

    def __init__(self, texts: pa.Array):
        laid = Texts(texts)
        raw = laid.data
        laid.data = np.where(_SEPARATES[raw], np.uint8(32), _LOWER[raw])
        words = laid.words()
        inside = np.zeros(len(raw) + 1, np.int8)
        inside[words.starts] += 1
        np.subtract.at(inside, words.ends, 1)
        letters = laid.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
        coded = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        self.vocabulary = coded.dictionary
        codes = coded.indices.to_numpy().astype(np.int64) + 1
        self.text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        piece = np.cumsum(_ENDS_PIECE[raw])[words.starts] + self.text
        self.words = [codes]
        hashes = [words.hashes]
        for ahead in range(1, WORDS):
            same = np.zeros(len(codes), bool)
            same[:-ahead] = piece[:-ahead] == piece[ahead:]
            self.words.append(np.where(same, np.roll(codes, -ahead), 0))
            hashes.append(np.where(same, np.roll(words.hashes, -ahead), np.uint64(0)))
        self.keys = np.zeros(len(codes), np.uint64)
        for bits, part in zip(KEY_BITS, hashes):
            self.keys = (self.keys << np.uint64(bits)) | (part >> np.uint64(64 - bits))


def find_cuts(texts: DataFrame, total: int) -> np.ndarray:
    """Keys that cut the suffixes into shares of about TASK_BYTES of text."""
    tasks = total // TASK_BYTES + 1
    if tasks == 1:
        return np.zeros(0, np.uint64)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"key": Suffixes(batch["text"]).keys.view(np.int64)})

    wanted = min(SAMPLED * tasks, MOST_SAMPLED)
    # Words take six bytes or so.
    sampled = texts.select("text").sample(min(1.0, 6 * wanted / total), seed=0).mapInArrow(keys, "key long")
    found = np.sort(sampled.limit(2 * wanted).toArrow()["key"].to_numpy().view(np.uint64))
    return np.unique(found[np.arange(1, tasks) * len(found) // tasks]) if len(found) else found


def equal_parts(words: list[np.ndarray], counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(suffix, length, frequency) of every phrase that ``least`` suffixes begin with.

    ``words`` holds the first, second, ... word of every suffix, and suffix i
    stands for ``counts[i]`` places in the texts.
    """
    pending = [(np.arange(len(counts)), 0)]
    while pending:
        pointers, depth = pending.pop()
        keys = words[depth][pointers]
        if len(keys) <= SMALL:
            order = np.argsort(keys, kind="stable")
            pointers, keys = pointers[order], keys[order]
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            sizes = np.add.reduceat(counts[pointers], starts)
            ends = np.append(starts[1:], len(keys))
            chosen = (sizes >= least) & (keys[starts] > 0)
            equal = [(pointers[a:b], n) for a, b, n in zip(*(x[chosen].tolist() for x in (starts, ends, sizes)))]
        else:
            pivot = keys[len(keys) // 2]
            for side in (keys < pivot, keys > pivot):
                if counts[pointers[side]].sum() >= least:
                    pending.append((pointers[side], depth))
            same = pointers[keys == pivot]
            size = int(counts[same].sum())
            equal = [(same, size)] if size >= least and pivot > 0 else []
        for part, size in equal:
            yield int(part[0]), depth + 1, size
            if depth + 1 < len(words):
                pending.append((part, depth + 1))


def count_phrases(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 10) -> DataFrame:
    """lang, words and n of every phrase of up to three words that occurs ``least`` times in a language.

    A row without words holds the number of all words of the language.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cuts = find_cuts(texts, total)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Suffixes(batch["text"])
            if not len(found.keys):
                continue
            langs = batch["lang"].dictionary_encode()
            # Equal suffixes of a language count once. A batch has under 2**21 words, long texts aside.
            first = langs.indices.to_numpy().astype(np.int64)[found.text] * (len(found.vocabulary) + 1) + found.words[0]
            rank = np.unique(first, return_inverse=True)[1]
            pairs = np.unique(rank * (len(found.vocabulary) + 1) + found.words[1], return_inverse=True)[1]
            _, at, counts = np.unique(pairs * (len(found.vocabulary) + 1) + found.words[2], return_index=True, return_counts=True)
            keys, lang_of = found.keys[at], langs.indices.to_numpy()[found.text[at]]
            task = np.searchsorted(cuts, keys, side="right").astype(np.int32)
            # How many leading words also begin suffixes of other tasks.
            split, low = np.zeros(len(at), np.uint8), sum(KEY_BITS)
            for bits in KEY_BITS[:-1]:
                low -= bits
                ends = [np.searchsorted(cuts, key, side="right") for key in (
                    keys >> np.uint64(low) << np.uint64(low), keys | np.uint64((1 << low) - 1))]
                split += ends[0] != ends[1]
            order = np.lexsort((task, lang_of))
            at, counts, split, task, lang_of = (x[order] for x in (at, counts, split, task, lang_of))
            columns = [found.vocabulary.take(pa.array(w[at] - 1, mask=w[at] == 0)) for w in found.words]
            phrases = pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string()), null_handling="skip")
            starts = np.flatnonzero(np.diff(task, prepend=-1) | np.diff(lang_of, prepend=-1))
            ends = np.append(starts[1:], len(at))
            lists = pa.LargeListArray.from_arrays(np.append(starts, len(at)), phrases)
            joined = pa.array([None if part is None else "\n".join(part) for part in lists.to_pylist()], pa.string())
            yield pa.record_batch([
                langs.dictionary.take(pa.array(lang_of[starts])), pa.array(task[starts]), joined,
                pa.array([counts[a:b].astype(np.int32).tobytes() for a, b in zip(starts, ends)], pa.binary()),
                pa.array([split[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], schema=SUFFIXES)

    def sort(table: pa.Table) -> pa.Table:
        lines = pc.split_pattern(table["suffixes"].combine_chunks(), "\n").flatten()
        parts = pc.split_pattern(lines, " ")
        coded = parts.flatten().dictionary_encode()
        sizes, codes = np.diff(parts.offsets.to_numpy()), coded.indices.to_numpy() + 1
        starts = np.cumsum(sizes) - sizes
        words = [np.where(sizes > ahead, codes[np.minimum(starts + ahead, len(codes) - 1)], 0) for ahead in range(WORDS)]
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).astype(np.int64)
        split = np.frombuffer(b"".join(table["split"].to_pylist()), np.uint8)
        found = [(at, length, n) for at, length, n in equal_parts(words, counts, least) if length > split[at]]
        for length in range(1, WORDS):
            rows = np.flatnonzero((split >= length) & (words[length - 1] > 0))
            if len(rows):
                _, first, group = np.unique(np.stack([w[rows] for w in words[:length]]), axis=1, return_index=True, return_inverse=True)
                sums = np.bincount(group.ravel(), counts[rows]).astype(np.int64)
                found += zip(rows[first].tolist(), [length] * len(first), sums.tolist())
        phrases = [[]] + [[int(words[depth][at]) - 1 for depth in range(length)] for at, length, _ in found]
        values = coded.dictionary.take(pa.array([code for phrase in phrases for code in phrase], pa.int64()))
        ends = np.cumsum([0, *map(len, phrases)]).astype(np.int32)
        return pa.table([pa.array([table["lang"][0].as_py()] * len(phrases), pa.string()), pa.ListArray.from_arrays(ends, values.cast(pa.string())),
                         pa.array([int(counts.sum()), *(n for _, _, n in found)], pa.int64())], schema=FOUND)

    sent = texts.mapInArrow(send, "lang string, task int, suffixes string, counts binary, split binary")
    return (sent.groupBy("lang", "task").applyInArrow(sort, "lang string, words array<string>, n long")
            .groupBy("lang", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.size("words") == 0)))


def find_collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 10, most: int = 2_000,
                      inside_percent: int = 50) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together most.

    Texts are lower-cased (A to Z), cut into pieces at punctuation and line
    ends, and into words at spaces and tabs. Phrases have two or three words
    within a piece and occur ``least`` times or more. A phrase that occurs a
    times can be cut into a first part that occurs l times and a rest that
    occurs r times; its score is the whole part of 1,000,000 * a * a / (l * r)
    for the cut where that is lowest. Phrases that in ``inside_percent`` of
    their occurrences or more lie within one and the same longer phrase are
    left out.

    Returns lang, rank (from 1), words, a, l, r, n (all words of the language)
    and score, by score, then frequency, then phrase. A null language is
    ``und``. Null and empty texts have no words, repeated rows count each time,
    and an empty table gives an empty result.
    """
    work_dir(docs.sparkSession)
    counted = count_phrases(docs, text=text, lang=lang, least=least).checkpoint()
    phrases = counted.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return counted.select("lang", F.col("words").alias(name), F.col("n").alias(count))

    size = F.size("words")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("left", F.slice("words", F.lit(1), F.col("k")))
            .withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]))
    # Products of counts pass 64 bits.
    score = F.expr("(1000000 * cast(a as decimal(16)) * a) div (cast(l as decimal(19)) * r)")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("words", start, length))))
    longer = (phrases.where(size > 2).select("lang", F.explode(inner).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    best = [F.desc("score"), F.desc("a"), F.array_join("words", " ")]
    kept = kept.select("lang", "words", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("words"), F.lit(64)).alias("share"))
    # The best of each share first, so that no task ranks a whole language.
    some = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(F.col("rank") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    totals = counted.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "words", "a", "l", "r", "n", "score")

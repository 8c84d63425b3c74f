"""Languages of a document as a mixture.

A document is taken as a mixture of languages, each with its own n-gram
probabilities. Expectation maximisation finds the proportions that make the
document's n-grams most likely. More languages always fit a little better,
so the set of languages grows only while the gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.fingerprints import BYTE_VALUES, Texts, slices, window_fingerprints
from marquee.session import ship_package

GRAM = 3
SLOTS = 1 << 16
LETTER = r"\p{L}"


def _gram_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, gram slot) pairs of the texts, with their counts."""
    slots = (window_fingerprints(BYTE_VALUES[texts.data], GRAM) >> np.uint64(48)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))
    inside = owner[:len(slots)] == owner[GRAM - 1:]
    keys, counts = np.unique(owner[:len(slots)][inside] * SLOTS + slots[inside], return_counts=True)
    return keys // SLOTS, keys % SLOTS, counts


def _lowered(text: str) -> Column:
    """Small letters, framed by spaces so that word ends count as grams."""
    return F.concat(F.lit(" "), F.lower(F.col(text)), F.lit(" "))


def learn_languages(labelled: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample_documents: int = 4_000) -> tuple[list[str], np.ndarray]:
    """N-gram probabilities of each language.

    Learns from about ``sample_documents`` documents per language, chosen by
    the hash of their id. The model holds 65,536 numbers per language.
    Returns the sorted languages and a (language, slot) table of
    probabilities, smoothed so that none is zero.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(LETTER)).select(
        F.col(lang).alias("lang"), _lowered(text).alias("text"), F.col(doc_id).alias("doc_id"))
    known = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not known:
        return [], np.zeros((0, SLOTS))
    names = sorted(known)
    chance = F.element_at(F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, sample_documents / known[n]))]),
                          F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 20)) < chance * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(names), SLOTS), np.int64)
        for batch in slices(batches, "text"):
            which = np.array([names.index(n) for n in batch["lang"].to_pylist()])
            docs, slots, counts = _gram_counts(Texts(batch["text"]))
            np.add.at(totals, (which[docs], slots), counts)
        which, slots = np.nonzero(totals)
        yield pa.record_batch({"language": which, "slot": slots, "n": totals[which, slots]})

    counted = (sample.select("lang", "text").mapInArrow(count, "language long, slot long, n long")
               .groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((len(names), SLOTS), 0.5)
    table[counted["language"], counted["slot"]] += counted["n"]
    return names, table / table.sum(axis=1, keepdims=True)


def mixture(owner: np.ndarray, likelihood: np.ndarray, counts: np.ndarray, texts: int,
            penalty: float = 3.0, rounds: int = 30) -> np.ndarray:
    """Language proportions of each text.

    ``likelihood`` is (gram, language) for the distinct grams of each text,
    sorted by text. Starts from the best single language and adds the one
    with the highest proportion in a free mixture, as long as that raises the
    log likelihood by more than ``penalty`` times the log of the text's size.
    """
    languages = likelihood.shape[1]
    filled, firsts = np.unique(owner, return_index=True)
    result = np.zeros((texts, languages))
    if not len(filled):
        return result
    place = np.repeat(np.arange(len(filled)), np.diff(np.append(firsts, len(owner))))
    size = np.add.reduceat(counts, firsts).astype(float)

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(rounds):
            parts = shares[place] * likelihood
            parts *= (counts / parts.sum(axis=1))[:, None]
            new = np.add.reduceat(parts, firsts) / size[:, None]
            moved = np.abs(new - shares).max()
            shares = new
            if moved < 1e-3:
                break
        fitted = np.einsum("ij,ij->i", shares[place], likelihood)
        return shares, np.add.reduceat(counts * np.log(fitted), firsts)

    single = np.add.reduceat(counts[:, None] * np.log(likelihood), firsts)
    best = single.max(axis=1)
    chosen = np.eye(languages)[single.argmax(axis=1)]
    shares, open_ = chosen.copy(), np.ones(len(filled), bool)
    free, _ = fit(np.ones_like(chosen))
    for _ in range(languages - 1):
        wider = chosen.copy()
        wider[np.arange(len(filled)), np.where(chosen > 0, -1, free).argmax(axis=1)] = 1
        wider_shares, fitted = fit(wider)
        open_ &= fitted - best > penalty * np.log(size + 1)
        if not open_.any():
            break
        chosen[open_], shares[open_], best[open_] = wider[open_], wider_shares[open_], fitted[open_]
    result[filled] = shares
    return result


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], *, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score and shares.

    lang_pred is the language with the highest proportion, score that
    proportion, and shares maps each language of the chosen set to its own.
    Null texts, texts without a letter, and all texts under an empty model
    are ``und`` with score 0 and no shares. Ids are never looked at.
    """
    ship_package(docs.sparkSession)
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            owner, slots, counts = _gram_counts(Texts(batch["text"]))
            shares = mixture(owner, shared.value[slots], counts, batch.num_rows)
            top = shares.argmax(axis=1)
            found = shares.max(axis=1) > 0
            rows, columns = np.nonzero(shares > 0)
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([names[t] if ok else "und" for t, ok in zip(top, found)], pa.string()),
                "score": np.minimum(shares.max(axis=1), 1.0),
                "shares": pa.MapArray.from_arrays(ends, pa.array([names[c] for c in columns], pa.string()), shares[rows, columns])})

    key = F.col(doc_id).alias("doc_id")
    und = F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.create_map().cast("map<string,double>").alias("shares")
    if not names:
        return docs.select(key, *und)
    worded = F.when(F.col(text).rlike(LETTER), _lowered(text)).otherwise("")
    rows = docs.select(key, worded.alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema[0].dataType.simpleString()}, lang_pred string, "
                                    "score double, shares map<string,double>")

"""Language identification that follows switches inside a text.

The script of a word's letters narrows the languages it can belong to. Each
remaining language scores the word by its letter trigrams, and a Viterbi pass
over the words picks the best sequence of languages, where every switch costs
a penalty. The document's language is the one that covers most letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: First code point of each script range; letters between two starts share a script.
SCRIPT_STARTS = [
    0x0041,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0780,  # other right-to-left scripts
    0x0900,  # Devanagari
    0x0980,  # Bengali
    0x0A00,  # Gurmukhi
    0x0A80,  # Gujarati
    0x0B00,  # other Indic scripts
    0x0E00,  # Thai
    0x0E80,  # Lao, Tibetan, Myanmar
    0x10A0,  # Georgian
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic, Khmer, Mongolian
    0x1E00,  # Latin, additional
    0x1F00,  # Greek, extended
    0x2C00,  # others
    0x3040,  # Hiragana and Katakana
    0x3400,  # Han
    0xA000,  # others
    0xAC00,  # Hangul syllables
    0xF900,  # Han, compatibility forms, and others
]
#: Ranges that continue an earlier script: position -> position of that script.
SAME_SCRIPT = {17: 0, 18: 1, 23: 15, 24: 21}
#: Labelled texts per language that the model is fitted on, about.
SAMPLE_PER_LANGUAGE = 3000
#: Cost of a switch between two words, in natural-log units.
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
RESULT = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"

_BUCKETS = 1 << 15
_WORD = regex.compile(r"\p{L}+")
_SLICE_CHARS = 1 << 20
#: A language admits a script that holds at least this share of its letters.
_SCRIPT_SHARE = 0.01


@dataclass
class LanguageModel:
    """Log probabilities of hashed letter trigrams, and the scripts, of each language."""

    languages: list[str]
    trigrams: np.ndarray  # (buckets, languages)
    scripts: np.ndarray  # (scripts, languages), boolean


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit a model on labelled texts; rows without text or label are left out.

    At most about ``SAMPLE_PER_LANGUAGE`` texts of each language take part,
    chosen by a hash of ``key``. Their counts are added up per language on the
    executors.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key).alias("draw"))
    rows = rows.where("text is not null and lang is not null")
    shares = {r["lang"]: SAMPLE_PER_LANGUAGE / r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return LanguageModel([], np.zeros((_BUCKETS, 0)), np.zeros((len(SCRIPT_STARTS), 0), bool))
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    chosen = rows.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    found = chosen.mapInPandas(_count_texts, "lang string, kind int, code int, n long")
    counts = found.groupBy("lang", "kind", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    trigrams = np.full((_BUCKETS, len(languages)), 0.3)
    scripts = np.zeros((len(SCRIPT_STARTS), len(languages)))
    column = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    for kind, table in enumerate((trigrams, scripts)):
        rows_of = (counts["kind"] == kind).to_numpy()
        np.add.at(table, (counts["code"].to_numpy()[rows_of], column[rows_of]), counts["n"].to_numpy()[rows_of])
    logs = np.log(trigrams / trigrams.sum(axis=0))
    return LanguageModel(languages, logs, scripts >= _SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def _count_texts(batches):
    """Trigram (kind 0) and script (kind 1) counts of each language in a partition."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            into = totals.setdefault(lang, (np.zeros(_BUCKETS, np.int64), np.zeros(len(SCRIPT_STARTS), np.int64)))
            for text in texts:
                trigrams, script, _ = _letters(" ".join(_WORD.findall(text)))
                into[0][:] += np.bincount(trigrams, minlength=_BUCKETS)
                into[1][:] += np.bincount(script, minlength=len(SCRIPT_STARTS))
    for lang, tables in totals.items():
        for kind, table in enumerate(tables):
            codes = np.flatnonzero(table)
            yield pd.DataFrame({"lang": lang, "kind": kind, "code": codes, "n": table[codes]})


def _letters(words: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter of space-separated words: its trigram's bucket, its script and its word's number."""
    codes = np.frombuffer(f" {words} ".lower().encode("utf-32-le", "replace"), np.uint32)
    at = np.flatnonzero(codes != 32)
    wide = codes.astype(np.uint64)
    mixed = (wide[at - 1] * 0x9E3779B1 + wide[at]) * 0x85EBCA77 + wide[at + 1]
    trigrams = ((mixed * 0xC2B2AE3D) >> np.uint64(17)) % _BUCKETS
    script = np.maximum(np.searchsorted(SCRIPT_STARTS, codes[at], "right") - 1, 0)
    for later, first in SAME_SCRIPT.items():
        script[script == later] = first
    return trigrams.astype(np.int64), script, (np.cumsum(codes == 32) - 1)[at]


def identify(text: Column | str, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``spans`` for each text.

    ``score`` is the share of letters in ``lang_pred``; ``spans`` are the
    stretches of one language by character positions. A text that is null or
    has no letter is ``und`` with score 0 and no span; so is every text if the
    model has no language. At a tie the language first in order wins.
    """

    @F.pandas_udf(RESULT)
    def label(texts: pd.Series) -> pd.DataFrame:
        order = sorted(range(len(texts)), key=lambda i: len(texts.iloc[i] or ""))
        found: list = [(UNKNOWN, 0.0, [])] * len(texts)
        part: list[int] = []
        size = 0
        for i in order:  # texts of like length together, so that the pass over words wastes no step
            part.append(i)
            size += len(texts.iloc[i] or "")
            if size > _SLICE_CHARS or i == order[-1]:
                for k, result in zip(part, _identify([texts.iloc[k] or "" for k in part], model, penalty)):
                    found[k] = result
                part, size = [], 0
        return pd.DataFrame(found, columns=["lang_pred", "score", "spans"])

    return label(text)


def _identify(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple]:
    words = [_WORD.findall(text) for text in texts]
    counts = np.array([len(w) for w in words])
    if not model.languages or not counts.sum():
        return [(UNKNOWN, 0.0, [])] * len(texts)
    trigrams, script, word_of = _letters(" ".join([w for ws in words for w in ws]))
    starts = np.flatnonzero(np.r_[True, word_of[1:] != word_of[:-1]])
    scores = np.add.reduceat(model.trigrams[trigrams], starts, axis=0)
    admitted = model.scripts[script[starts]]
    scores[~admitted & admitted.any(axis=1, keepdims=True)] -= 1000
    weight = np.diff(np.r_[starts, len(word_of)])
    labels = best_path(scores, counts, penalty)
    text_of = np.repeat(np.arange(len(texts)), counts)
    letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters, (text_of, labels), weight)
    total = letters.sum(axis=1)
    best = letters.argmax(axis=1)
    ends = np.cumsum(counts)
    return [
        (model.languages[best[i]], letters[i, best[i]] / total[i], _spans(texts[i], labels[ends[i] - counts[i] : ends[i]], model))
        if counts[i]
        else (UNKNOWN, 0.0, [])
        for i in range(len(texts))
    ]


def _spans(text: str, labels: np.ndarray, model: LanguageModel) -> list[dict]:
    """Stretches of one language, each up to the first word of the next."""
    switches = np.flatnonzero(np.diff(labels)) + 1
    if len(switches):
        first_letters = [match.start() for match in _WORD.finditer(text)]
        borders = [0, *(first_letters[k] for k in switches), len(text)]
    else:
        borders = [0, len(text)]
    names = [model.languages[labels[k]] for k in (0, *switches)]
    return [{"start": a, "end": b, "lang": name} for a, b, name in zip(borders, borders[1:], names)]


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each row of ``scores``, for consecutive sequences of ``counts`` rows.

    All sequences advance together, longest first, so that each step works on
    an array.
    """
    order = np.argsort(-counts, kind="stable")
    begins = (np.cumsum(counts) - counts)[order]
    lengths = counts[order]
    steps = int(lengths[0])
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # sequences longer than each step
    best = np.zeros((len(counts), scores.shape[1]))
    switched = np.zeros(scores.shape, bool)
    origin = np.zeros(len(scores), np.int32)
    for step in range(steps):
        n = active[step]
        rows = begins[:n] + step
        if step:
            top = best[:n].argmax(axis=1)
            jump = best[np.arange(n), top][:, None] - penalty
            switched[rows] = jump > best[:n]
            origin[rows] = top
            best[:n] = np.maximum(best[:n], jump)
        best[:n] += scores[rows]
    labels = np.zeros(len(scores), np.int32)
    state = best.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        rows = begins[:n] + step
        labels[rows] = state[:n]
        state[:n] = np.where(switched[rows, state[:n]], origin[rows], state[:n])
    return labels


def identify_documents(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``; columns of these names are replaced."""
    found = docs.select("*", identify(text_column, model, penalty).alias("_language_found"))
    names = ["lang_pred", "score", "spans"]
    return found.withColumns({n: F.col(f"_language_found.{n}") for n in names}).drop("_language_found")

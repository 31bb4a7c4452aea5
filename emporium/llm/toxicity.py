"""Toxicity scores that see through disguised spelling.

A disguised word ("1d10t", "s-t-u-p-i-d", "looooser") is a letter sequence
sent through a noisy channel that swaps letters for look-alikes, repeats them
or puts signs or spaces between them. For each suspicious token, a lattice holds the
letters that each character may stand for, and a Viterbi search finds the most
probable word under a character language model counted over the whole corpus.
The restored text is then scored by the words and word beginnings that set
toxic documents apart.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm import logistic

#: Letters that a character may stand for, beside itself.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "¡": "i",
}
#: The same for words in Cyrillic and in Greek letters.
CYRILLIC_LOOK_ALIKES = {"0": "о", "1": "и", "3": "зе", "4": "ч", "6": "б", "8": "в", "9": "я", "@": "а", "$": "с", "!": "и", "(": "с"}
GREEK_LOOK_ALIKES = {"0": "οθ", "1": "ι", "3": "ε", "4": "α", "7": "τ", "8": "β", "9": "ρ", "@": "α", "$": "σ", "!": "ι", "+": "τ", "€": "ε"}
#: Signs put between the letters of a word.
SEPARATORS = "-._*~^'"
#: From this predicted probability on a document is rejected.
THRESHOLD = 0.3

#: Costs, in natural-log units, of the channel's changes.
_SWAP, _DROP, _DROP_LOOK_ALIKE = 0.7, 0.3, 8.0
#: Latin, Greek and Cyrillic letters in lower case.
_LETTER = "a-zß-öø-ɏͰ-ԯḀ-ỿ"
_WORD = re.compile(r"[^\W\d_]+")
_SIGNS = re.escape("".join(LOOK_ALIKES))
#: Tokens that may be disguised: a look-alike or separator between letters, or a letter three times in a row.
_SUSPECT = re.compile(
    rf"(?<![\w@$])(?=[{_SIGNS}]?[{_LETTER}]*(?:[{_SIGNS}{re.escape(SEPARATORS)}]+[{_LETTER}]|([{_LETTER}])\1\1))"
    rf"[{_LETTER}{_SIGNS}{re.escape(SEPARATORS)}]{{3,}}+"
)
#: No word has a letter more than three times in a row.
_REPEATED = re.compile(r"(.)\1{3,}")
#: Single letters set apart by spaces.
_SPACED = re.compile(rf"(?<!\w)[{_LETTER}](?: +[{_LETTER}{_SIGNS}](?!\w)){{2,}}+")
#: Characters that the language model tells apart; all others are one class more.
_ALPHABET = " abcdefghijklmnopqrstuvwxyzабвгдежзийклмнопрстуфхцчшщъыьэюяαβγδεζηθικλμνξοπρςστυφχψω"
_CLASSES = len(_ALPHABET) + 1
_CLASS_OF = np.full(0x500, _CLASSES - 1)
_CLASS_OF[[ord(x) for x in _ALPHABET]] = range(len(_ALPHABET))
#: Texts whose characters are counted at once.
_TEXTS = 100
_BEGINNINGS = (4, 5, 6)
#: A telling feature occurs in so many toxic sample documents at least, with such log odds.
_LEAST_DOCUMENTS, _LEAST_ODDS = 5, 2.0


@dataclass
class ToxicityModel:
    """The language model's trigram log probabilities, log odds of telling words, and the calibration."""

    trigrams: np.ndarray
    odds: dict[str, float]
    intercept: float = 0.0
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each character class after two others, from all texts of ``docs``."""
    counts = docs.select(F.col(text).alias("text")).mapInPandas(_count_trigrams, "code int, n long")
    rows = counts.groupBy("code").agg(F.sum("n").alias("n")).toPandas()  # _CLASSES ** 3 rows at most
    table = np.full(_CLASSES**3, 0.05)
    table[rows["code"].to_numpy(int)] += rows["n"].to_numpy(float)
    table = table.reshape(_CLASSES**2, _CLASSES)
    return np.log(table / table.sum(axis=1, keepdims=True)).reshape(_CLASSES, _CLASSES, _CLASSES)


def _count_trigrams(batches):
    totals = np.zeros(_CLASSES**3, np.int64)
    for batch in batches:
        texts = batch["text"].dropna()
        for start in range(0, len(texts), _TEXTS):
            codes = _class_codes("".join(f"  {' '.join(_WORD.findall(t))} " for t in texts[start : start + _TEXTS]).lower())
            totals += np.bincount((codes[:-2] * _CLASSES + codes[1:-1]) * _CLASSES + codes[2:], minlength=len(totals))
    totals[:: _CLASSES**2] = 0  # Two spaces in a row only part the texts.
    codes = np.flatnonzero(totals)
    yield pd.DataFrame({"code": codes, "n": totals[codes]})


def _class_codes(text: str) -> np.ndarray:
    return _CLASS_OF[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), len(_CLASS_OF) - 1)]


def restore(text: str, trigrams: np.ndarray) -> str:
    """``text`` in lower case with its disguised words spelled out."""
    text = _SPACED.sub(lambda match: decode(" ".join(match[0].split()), trigrams), text.lower())
    return _SUSPECT.sub(lambda match: decode(match[0], trigrams), text)


def decode(token: str, trigrams: np.ndarray) -> str:
    """The most probable word or words behind ``token``.

    Characters stand for themselves, for a look-alike, or for nothing if they
    separate or repeat; exclamation marks at the end are none. A space parts
    two words or stands for nothing. The search keeps the best spelling for
    each pair of last letters, as its last letter and the spelling before it.
    """
    token = _REPEATED.sub(r"\1\1\1", token.rstrip("!"))
    look_alikes = _look_alikes(token)
    tails: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ("", None))}
    for character in token:
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        itself = character.isalpha() or character == " "
        letters = [(character, 0.0)] if itself else [(x, _SWAP) for x in look_alikes.get(character, "")]
        coded = [(letter, change, _class_code(letter)) for letter, change in letters]
        dropped = 0.0 if character == " " else _DROP_LOOK_ALIKE if character in LOOK_ALIKES else _DROP
        for (before, last), (cost, word) in tails.items():
            steps = [
                ((last, code), cost + change - trigrams[before, last, code], (letter, word)) for letter, change, code in coded
            ]
            if not character.isalpha() or word[0] == character:
                steps.append(((before, last), cost + dropped, word))
            for tail, total, spelled in steps:
                if tail not in following or total < following[tail][0]:
                    following[tail] = (total, spelled)
        tails = following or tails
    _, word = min(((cost - trigrams[before, last, 0], word) for (before, last), (cost, word) in tails.items()), key=lambda x: x[0])
    letters = []
    while word[1]:
        letters.append(word[0])
        word = word[1]
    return "".join(reversed(letters))


def _look_alikes(token: str) -> dict[str, str]:
    """What signs may stand for in the script of the token's first Greek or Cyrillic letter, else in Latin."""
    other = next((x for x in token if "Ͱ" <= x <= "ԯ"), "")
    return LOOK_ALIKES if not other else GREEK_LOOK_ALIKES if other < "Ѐ" else CYRILLIC_LOOK_ALIKES


def _class_code(letter: str) -> int:
    return int(_CLASS_OF[min(ord(letter), len(_CLASS_OF) - 1)])


def features(words: set[str]) -> set[str]:
    """The words (marked as whole) and their beginnings."""
    return {f"{w} " for w in words} | {w[:n] for w in words for n in _BEGINNINGS if len(w) > n}


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit the model: the language model on all ``docs``, the rest on a bounded sample of ``labels``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the
    0/1 column ``label``, and rows to train on only.
    """
    model = ToxicityModel(character_model(docs), {})
    sample = logistic.sampled_documents(docs.select("doc_id", "text"), logistic.sample_labels(labels, label))
    sample = sample.select("text", "label").persist()
    try:
        sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        trigrams = model.trigrams

        def telling(batches):
            for batch in batches:
                rows = [
                    (feature, label)
                    for text, label in zip(batch["text"], batch["label"])
                    for feature in features(set(_WORD.findall(restore(text or "", trigrams))))
                ]
                yield pd.DataFrame(rows, columns=["feature", "label"])

        counts = sample.mapInPandas(telling, "feature string, label int").groupBy("feature")
        toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
        odds = F.log((toxic + 0.5) / (sizes.get(1, 0) + 1)) - F.log((clean + 0.5) / (sizes.get(0, 0) + 1))
        chosen = counts.agg(odds.alias("odds"), toxic.alias("toxic"))
        chosen = chosen.where((F.col("toxic") >= _LEAST_DOCUMENTS) & (F.col("odds") >= _LEAST_ODDS))
        model.odds = {r["feature"]: r["odds"] for r in chosen.collect()}
        evidence = sample.select(_evidence("text", model).alias("x"), "label").toPandas()
    finally:
        sample.unpersist()
    x = np.array(evidence["x"].tolist(), float).reshape(-1, 3)
    model.intercept, weights = logistic.fit(x, evidence["label"].to_numpy(float))
    model.weights = tuple(map(float, weights))
    return model


def _evidence(text: Column | str, model: ToxicityModel) -> Column:
    """Of each text: whether any word is telling, the log of their summed odds, and their share of the words."""

    @F.pandas_udf("array<double>")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([_weigh(t, model) for t in texts], dtype=object)

    return weigh(text)


def _weigh(text: str | None, model: ToxicityModel) -> list[float]:
    words = _WORD.findall(restore(text or "", model.trigrams))
    odds, total, hits = model.odds, 0.0, 0
    for word in words:
        found = odds.get(f"{word} ") or max([odds.get(word[:n], 0.0) for n in _BEGINNINGS if len(word) > n], default=0.0)
        if found:
            total += found
            hits += 1
    return [float(hits > 0), math.log1p(total), math.log1p(1000 * hits / (len(words) + 20))]


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts have no telling word."""
    evidence = _evidence(text, model)
    weighted = F.aggregate(
        F.arrays_zip(evidence.alias("x"), F.array(*map(F.lit, model.weights)).alias("w")),
        F.lit(model.intercept),
        lambda total, pair: total + pair["x"] * pair["w"],
    )
    return 1 / (1 + F.exp(-weighted))


def score_documents(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    Columns of these names are replaced; all rows and other columns stay.
    """
    scored = docs.withColumn("score", score(text_column, model))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

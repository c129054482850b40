"""Language identification by hierarchical discrimination.

A first set of linear support vector machines tells language families apart;
within the chosen family, one machine per pair of languages votes. Features
are hashed character trigrams of the whole text. The machines are fitted on a
bounded number of labelled texts per language and then read every text in one
pass without a shuffle.

The machines always name one of their languages. Whether a text is in that
language at all is told by its trigrams: on average they must be more likely
under the language's own trigram frequencies than if all were equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import materialize

UNDETERMINED = "und"
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "pl", "cs", "uk", "bg", "sk", "sr", "hr", "sl"),
}
DIMENSIONS = 4096


def features(texts: list[str]) -> np.ndarray:
    """Unit vectors of damped character-trigram counts; everything but letters
    counts as one space."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts):
        c = np.frombuffer(f"  {text.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = (c >= 97) & ((c <= 122) | (c >= 0xAA)) & (c != 0xD7) & (c != 0xF7)
        c = np.where(letter, c, np.uint32(32))
        mixed = (c[:-2] * np.uint32(0x9E3779B1)) ^ (c[1:-1] * np.uint32(0x85EBCA77)) ^ (c[2:] * np.uint32(0xC2B2AE3D))
        row += np.sqrt(np.bincount((mixed * np.uint32(0x27D4EB2F)) >> 20, minlength=DIMENSIONS))
        row /= np.linalg.norm(row)
    return rows


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _log_ratios(x: np.ndarray) -> np.ndarray:
    """For each trigram, the log of its frequency in a language's texts over an
    even one. Few texts say little of what they lack, so they are evened out more."""
    total = x.sum(0, dtype=np.float64)
    even = max(0.1, 1 / (1 + len(x) ** 0.5))
    logs = np.log((1 - even) * total * (DIMENSIONS / total.sum()) + even)
    logs[features([""])[0] > 0] = 0  # spaces alone are in every language
    return logs


@dataclass
class Pairwise:
    """One linear machine per pair of classes; the class with most won pairs wins."""
    classes: list[str]
    weights: np.ndarray  # one row per pair, the last column is the bias

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> Pairwise:
        classes, weights = sorted(set(y)), []
        for a, b in combinations(classes, 2):
            rows = np.hstack([x[(y == a) | (y == b)], np.ones((((y == a) | (y == b)).sum(), 1), np.float32)])
            sign = np.where(y[(y == a) | (y == b)] == a, 1.0, -1.0)
            # Both classes weigh the same; squared hinge loss by accelerated gradient steps.
            each = np.where(sign > 0, 0.5 / (sign > 0).sum(), 0.5 / (sign < 0).sum())
            w = ahead = np.zeros(rows.shape[1])
            for step in range(steps):
                slack = np.maximum(0, 1 - sign * (rows @ ahead))
                after = ahead + 0.25 * 2 * ((each * sign * slack) @ rows - penalty * ahead)
                ahead = after + step / (step + 3) * (after - w)
                w = after
            weights.append(w)
        return cls(classes, np.array(weights).reshape(-1, x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's index for each row and, from 0 to 1, how clearly it won."""
        n = len(self.classes)
        support = np.zeros((len(x), n))
        clear = np.ones((len(x), n))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1] if n > 1 else np.zeros((len(x), 0))
        for margin, (a, b) in zip(margins.T, combinations(range(n), 2)):
            sure = 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))
            support[:, a] += (margin >= 0) + 0.01 * sure  # sureness only parts equal votes
            support[:, b] += (margin < 0) + 0.01 * (1 - sure)
            clear[:, a], clear[:, b] = np.minimum(clear[:, a], sure), np.minimum(clear[:, b], 1 - sure)
        best = support.argmax(1)
        return best, clear[np.arange(len(x)), best]


class LanguageModel:
    """Families first, then the languages of the winning family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray, families=FAMILIES):
        family_of = {lang: name for name, members in families.items() for lang in members}
        family = np.array([family_of.get(lang, lang) for lang in languages], dtype=object)
        self.families = Pairwise.fit(x, family)
        self.within = [Pairwise.fit(x[family == f], languages[family == f]) for f in self.families.classes]
        self.log_ratios = {lang: _log_ratios(x[languages == lang]) for lang in set(languages)}

    def recognise(self, texts: list[str]) -> list[bool]:
        """Whether each text is in a learned language. Without any, every text
        with a letter passes: nothing speaks against it."""
        passed = [_has_letter(t) for t in texts]
        known = np.flatnonzero(passed)
        if len(known) and self.log_ratios:
            x = features([texts[i] for i in known])
            for i, row, lang in zip(known, x, self._languages(x)[0]):
                passed[i] = bool(row @ self.log_ratios[lang] > 0)
        return passed

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        known = [i for i, t in enumerate(texts) if _has_letter(t)]
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not known or not self.families.classes:
            return languages, scores
        for i, lang, score in zip(known, *self._languages(features([texts[i] for i in known]))):
            languages[i], scores[i] = lang, score
        return languages, scores

    def _languages(self, x: np.ndarray) -> tuple[list[str], list[float]]:
        languages, scores = [UNDETERMINED] * len(x), [0.0] * len(x)
        families, sure = self.families.predict(x)
        for f, machine in enumerate(self.within):
            rows = np.flatnonzero(families == f)
            if len(rows):
                winners, clear = machine.predict(x[rows])
                for r, w, c in zip(rows, winners, clear):
                    languages[r], scores[r] = machine.classes[w], float(c * sure[r])
        return languages, scores


def fit(labelled: DataFrame, per_language: int = 500, families=FAMILIES) -> LanguageModel:
    """Fit on up to ``per_language`` different texts of each language, those with
    the least hashes; copies count once, so every language is learned. Rows without
    text or language are left out. Features are made on the executors; the session's
    driver gets 16 KB for each drawn text and never more than the limit."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "text", "lang", F.xxhash64("text").alias("_hash"))
    least = Window.partitionBy("lang").orderBy("_hash")
    chosen = materialize(usable.select("lang", "_hash").distinct().withColumn("_place", F.row_number().over(least))
                         .where(F.col("_place") <= per_language).drop("_place"), "sample")
    if chosen.isEmpty():
        return LanguageModel(np.zeros((0, DIMENSIONS), np.float32), np.array([], dtype=object), families)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"lang": b["lang"], "x": [r.tobytes() for r in features(b["text"].tolist())]})

    drawn = (usable.join(chosen, ["lang", "_hash"]).groupBy("lang", "_hash").agg(F.min("text").alias("text"))
             .mapInPandas(vectors, "lang string, x binary")
             .toPandas().sort_values(["lang", "x"]))
    x = np.frombuffer(b"".join(drawn["x"]), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(x, drawn["lang"].to_numpy(dtype=object), families)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` plus ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0. The
    prediction uses nothing but the whole text; existing columns of the two
    names are replaced."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # at most a few hundred kilobytes for each language pair

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out: tuple[list, list] = ([], [])
        for i in range(0, len(texts), 500):
            for column, part in zip(out, shared.value.predict(texts.iloc[i:i + 500].tolist())):
                column.extend(part)
        return pd.DataFrame({"lang_pred": out[0], "score": out[1]})

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("_p")).select(*kept, "_p.*")


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a language the model has learned;
    if it has learned none, those whose text has a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def recognised(texts: pd.Series) -> pd.Series:
        return pd.Series([kept for i in range(0, len(texts), 500)
                          for kept in shared.value.recognise(texts.iloc[i:i + 500].tolist())], dtype=bool)

    return docs.where(recognised("text"))


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from training: a checksum of its id decides."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds == fold, F.lit(False))


def language_predictions(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from four fifths of those with one."""
    out = held_out(F.col("doc_id"))
    model = fit(docs.where(~out))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", out.alias("held_out"), "lang_pred", "score"))

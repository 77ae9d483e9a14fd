"""Language identification in two steps: the language family first, then the language within it.

Linear support vector machines over hashed letter sequences decide both: one against the rest for families, one
against one for the closely related languages of a family.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migaudit.llm.words import pieces, texts_of
from migaudit.sources.tables import read_table

UNDETERMINED = "und"
# Language codes by family; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af yi lb fy",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "indo-aryan": "hi ur bn mr gu pa ne si",
    "turkic": "tr az kk ky uz tk tt",
    "uralic": "fi et hu",
}
DIMENSIONS = 4096
# All texts learned from, over all languages; they are gathered on the driver, 16 KB each.
TRAINING_ROWS = 2000

# ASCII letters in lower case and all bytes of other characters count as letters; the rest separates words.
_LETTERS = np.full(256, 32, np.uint64)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def features(text: bytes | None) -> np.ndarray | None:
    """How often each hashed run of two, three and four bytes occurs, at unit length; None without a letter."""
    if not text or not (any(65 <= b <= 90 or 97 <= b <= 122 for b in text[:64]) or any(map(str.isalpha, text.decode()))):
        return None
    counts = np.zeros(DIMENSIONS)
    for piece in pieces(text):
        letters = _LETTERS[np.frombuffer(b" " + piece + b" ", np.uint8)]
        letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
        runs = letters
        for length in (2, 3, 4):
            if len(letters) < length:
                break
            runs = runs[:-1] << np.uint64(8) | letters[length - 1:]
            hashes = (runs + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)
            counts += np.bincount(hashes.astype(np.int64), minlength=DIMENSIONS)
    values = np.sqrt(counts)
    return values / np.linalg.norm(values)


def train(rows: np.ndarray, sides: np.ndarray, penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """Weights, the last one constant, of a linear support vector machine for ``sides`` of 1 and -1.

    Minimises the squared hinge loss, with both sides weighing the same, by accelerated gradient steps.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32)
    share = np.where(sides > 0, 0.5 / max((sides > 0).sum(), 1), 0.5 / max((sides < 0).sum(), 1))
    share = share.astype(np.float32)
    sides = sides.astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in map(np.float32, range(steps)):
        short = np.maximum(0, 1 - sides * (rows @ ahead))
        moved = ahead + 0.25 * (2 * rows.T @ (share * short * sides) - penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def _chances(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-4 * np.clip(margins, -50, 50)))


@dataclass
class LanguageModel:
    """Families with a machine each, and for each family its languages with a machine for each pair."""

    families: dict[str, np.ndarray]
    languages: dict[str, list[str]]
    pairs: dict[tuple[str, str], np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, langs: list[str]) -> LanguageModel:
        family_of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
        langs_array = np.array(langs, object)
        languages: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            languages.setdefault(family_of.get(lang, lang), []).append(lang)
        families = {name: train(rows, np.where(np.isin(langs_array, members), 1, -1))
                    for name, members in languages.items()}
        pairs = {}
        for members in languages.values():
            for i, a in enumerate(members):
                for b in members[i + 1:]:
                    own = np.isin(langs_array, [a, b])
                    pairs[a, b] = train(rows[own], np.where(langs_array[own] == a, 1, -1))
        return cls(families, languages, pairs)

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1."""
        row = np.append(row, 1)
        names = list(self.families)
        chances = _chances(np.array([self.families[name] @ row for name in names]))
        best = int(np.argmax(chances))
        family_score = float(chances[best]) if len(names) > 1 else 1.0
        members = self.languages[names[best]]
        won = dict.fromkeys(members, 0.0)
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                chance = float(_chances(self.pairs[a, b] @ row))
                won[a] += chance
                won[b] += 1 - chance
        lang = max(members, key=won.get)
        return lang, family_score * (won[lang] / (len(members) - 1) if len(members) > 1 else 1.0)


def _features_column() -> Callable:
    @F.arrow_udf("binary")
    def column(texts: pa.Array) -> pa.Array:
        rows = (features(text) for text in texts_of(texts))
        return pa.array([None if row is None else row.astype(np.float32).tobytes() for row in rows], pa.binary())
    return column


def learn_languages(examples: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from ``examples(doc_id, text, lang)``: at most ``training_rows``, as many of each language.

    Which rows are taken depends on a hash of their ids.  None if there is no text with a letter and a language.
    """
    examples = examples.where("lang is not null and text is not null")
    languages = examples.select("lang").distinct().count()
    in_order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = examples.select("doc_id", "lang").withColumn("n", F.row_number().over(in_order)).where(
        F.col("n") <= training_rows // max(languages, 1)).select("doc_id").distinct()
    rows = examples.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "lang", _features_column()("text").alias("f")).collect()
    rows = [r for r in rows if r.f is not None]
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.lang))
    return LanguageModel.fit(np.array([np.frombuffer(r.f, np.float32) for r in rows]), [r.lang for r in rows])


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred`` and ``score``.

    ``lang_pred`` is ``und``, with a score of 0, for a text that is null or has no letter, or without a model.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [(UNDETERMINED, 0.0) if model is None or (row := features(t)) is None else model.predict(row)
                 for t in texts_of(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang_pred", "score"])
    return predict(text)


def languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the whole ``documents`` table; a quarter of the documents, by id, is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted_language(docs["text"], model).alias("p")).select(
        "doc_id", "held_out", "p.*")

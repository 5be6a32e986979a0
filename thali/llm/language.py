"""Language identification by a sparse linear model on character n-grams.

Texts become TF-IDF weighted counts of their letter 1- to 3-grams, hashed to a
fixed number of features.  A multinomial logistic regression is fitted with
follow-the-regularised-leader updates under an elastic-net penalty, which
leaves most weights at exactly zero, and its scores are then calibrated with
one temperature, chosen on rows the fit has not seen.

Document frequencies come from every labelled row.  Only the fit itself uses a
bounded sample: at most ``FIT_ROWS`` rows of each language, taken in hash order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thali.llm.shared import read_corpus

FEATURES = 1 << 15
FIT_ROWS = 1500
MIN_SCORE = 0.5
UNKNOWN = "und"
_SPAN = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams of the letters of ``text`` with their counts.

    Case is folded and every run of other characters counts as one space.
    Long texts are read in spans, so memory follows the span, not the text.
    Both arrays are empty when the text is null or has no letter.
    """
    total = np.zeros(FEATURES, np.int64)
    text = text or ""
    seen = False
    for at in range(0, len(text), _SPAN):
        part = text[at:at + _SPAN].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        distinct, where = np.unique(codes, return_inverse=True)
        letter = np.array([chr(c).isalpha() for c in distinct.tolist()], bool)[where]
        if not letter.any():
            continue
        seen = True
        codes = np.where(letter, codes, np.uint64(32))
        keep = letter | np.concatenate([[True], letter[:-1]])
        codes = np.concatenate([[np.uint64(32)], codes[keep], [np.uint64(32)]])
        key = np.zeros(len(codes), np.uint64)
        for size in (1, 2, 3):
            key = key[:len(codes) - size + 1] * np.uint64(0x110001) + codes[size - 1:] + np.uint64(size)
            hashed = (key * _MIX) >> np.uint64(64 - 15)
            total += np.bincount(hashed.astype(np.int64), minlength=FEATURES)
    found = np.flatnonzero(total) if seen else np.empty(0, np.int64)
    return found, total[found]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``texts`` (text) each feature occurs, and the number of rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[grams(text)[0]] += 1
            rows += len(batch)
        hit = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": np.append(hit, -1), "n": np.append(seen[hit], rows)})

    sums = (texts.select("text").mapInPandas(count, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")).collect())  # FEATURES + 1 rows at most
    counts = {r["feature"]: r["n"] for r in sums}
    rows = counts.pop(-1, 0)
    seen = np.zeros(FEATURES, np.int64)
    seen[list(counts)] = list(counts.values())
    return seen, rows


@dataclass
class LanguageModel:
    """Weights per feature and language, with the temperature of its scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found, counts = grams(text)
        values = (1 + np.log(counts)) * self.idf[found] if len(found) else np.empty(0)
        norm = np.sqrt(values @ values)
        return found, values / norm if norm else values

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language with its probability; ``und`` and 0 without letters."""
        found, values = self.features(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        chance = _softmax(values @ self.weights[found] / self.temperature)
        best = int(np.argmax(chance))
        return self.languages[best], float(min(1.0, chance[best]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, *, epochs: int = 3,
                alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Follow-the-regularised-leader weights (feature x class) with an elastic-net penalty.

    ``rows`` hold feature ids, values and the class.  Each weight has its own
    step size and stays zero until its summed gradient exceeds ``l1``.
    """
    z = np.zeros((FEATURES, classes))
    n = np.zeros((FEATURES, classes))

    def weights(at) -> np.ndarray:
        slack = np.maximum(np.abs(z[at]) - l1, 0)
        return -np.sign(z[at]) * slack / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            found, values, label = rows[i]
            w = weights(found)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n[found] + gradient**2
            z[found] += gradient - (np.sqrt(grown) - np.sqrt(n[found])) / alpha * w
            n[found] = grown
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which ``labels`` are likeliest, between 0.05 and 20."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    rows = np.arange(len(labels))
    loss = [-np.log(_softmax(logits / t)[rows, labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language_model(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit on ``labelled`` (text, lang); rows without a letter or label are ignored.

    Every row counts towards the document frequencies.  At most ``fit_rows``
    distinct texts of each language, lowest hash first, are used for the
    weights; one in five of them is kept apart to calibrate the temperature.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled.withColumn("h", F.xxhash64("text"))
    seen, rows = document_frequencies(labelled)

    def lowest(keys: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy("h")
        return keys.withColumn("place", F.row_number().over(order)).where(F.col("place") <= fit_rows)

    # hashes alone are sorted, first in shares of each language, so a frequent one is spread over many tasks
    keys = labelled.select("lang", "h").distinct().withColumn("share", F.pmod("h", F.lit(256)))
    picked = F.broadcast(lowest(lowest(keys, "lang", "share"), "lang").select("lang", "h"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [grams(t) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "h": batch["h"], "found": [p[0].astype("<i4").tobytes() for p in pairs],
                                "weight": [(1 + np.log(p[1])).astype("<f4").tobytes() for p in pairs]})

    sample = (labelled.join(picked, ["lang", "h"]).dropDuplicates(["lang", "h"]).select("lang", "h", "text")
              .mapInPandas(encode, "lang string, h long, found binary, weight binary")  # far smaller than lists of numbers
              .where(F.length("found") > 0).toPandas().sort_values(["lang", "h"], ignore_index=True))
    languages = sorted(sample["lang"].unique())
    idf = np.log((1 + rows) / (1 + seen)) + 1
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    encoded = []
    for lang, found, weight in zip(sample["lang"], sample["found"], sample["weight"]):
        found = np.frombuffer(found, "<i4")
        values = np.frombuffer(weight, "<f4") * idf[found]
        encoded.append((found, (values / np.sqrt(values @ values)).astype(np.float32), languages.index(lang)))
    apart = [row for i, row in enumerate(encoded) if i % 5 == 4]
    model.weights = fit_weights([row for i, row in enumerate(encoded) if i % 5 != 4], len(languages))
    if apart:
        logits = np.array([values @ model.weights[found] for found, values, _ in apart])
        model.temperature = fit_temperature(logits, np.array([label for _, _, label in apart]))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (any columns, one named text) as struct ``doc`` with lang_pred and score.

    Each whole text is scored by itself, with nothing but the text as input.
    A null text or one without a letter gives ``und`` and 0; so does every
    text when the model learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES x languages numbers

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        predict(F.col("text")).alias("found"))
            .select("doc", "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the rows whose language cannot be told.

    Learns from the rows of ``docs`` that carry a language, then drops texts
    without a letter and texts whose likeliest language scores below
    ``min_score``.  All columns stay as they are; the given language of a row
    has no say in whether it stays.  When no row carries a language, nothing
    can be learned and only texts without a letter go.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    return (identify(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
            .select("doc.*"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    A fourth of the documents, chosen by a checksum of their id, is held out:
    neither their text nor their label is learned from.
    """
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return (identify(docs.select("doc_id", "held_out", "text"), model)
            .select("doc.doc_id", "doc.held_out", "lang_pred", "score"))

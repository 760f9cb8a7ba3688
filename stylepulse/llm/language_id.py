"""Language identification: multinomial naive Bayes over hashed character n-grams.

Tasks count the n-grams of their labelled texts, Spark sums the counts per language, and
the matrix of log probabilities (languages x buckets) is broadcast to the scoring tasks,
which add up the entries of the n-grams that a text has.

Null texts and texts without a letter get the language ``und`` and score 0, as does every
text if nothing is labelled. Repeated rows are scored, and counted in training, each by itself. Very
long texts are read whole, in portions, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stylepulse.llm.corpus import hashed_ngrams, read

UNDETERMINED = "und"
_DOCUMENTS = -1


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities: one row per language, one column per bucket and a last one of zeros."""

    languages: list[str]
    priors: np.ndarray
    log_probabilities: np.ndarray
    sizes: tuple[int, ...]


def train(
    labelled: DataFrame, *, text: str = "text", lang: str = "lang",
    sizes: tuple[int, ...] = (2, 3), buckets: int = 1 << 15, smoothing: float = 0.5,
) -> LanguageModel:
    """Fit the classifier on every row with a text and a language.

    What reaches Spark's driver is one count per language and bucket, whatever the number of rows.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for frame in frames:
            for name, group in frame.groupby("lang"):
                total = totals.setdefault(name, np.zeros(buckets + 1, dtype=np.int64))
                documents[name] = documents.get(name, 0) + len(group)
                for _, _, grams in hashed_ngrams(group["text"], sizes, buckets):
                    total += np.bincount(grams, minlength=buckets + 1)
        for name, total in totals.items():
            seen = np.flatnonzero(total[:buckets])
            yield pd.DataFrame({
                "lang": name,
                "bucket": np.append(seen, _DOCUMENTS),
                "n": np.append(total[seen], documents[name]),
            })

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (
        rows.mapInPandas(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    row = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy(dtype=np.float64)
    of_documents = bucket == _DOCUMENTS
    documents = np.zeros(len(languages))
    documents[row[of_documents]] = n[of_documents]
    matrix = np.full((len(languages), buckets), smoothing)
    matrix[row[~of_documents], bucket[~of_documents]] += n[~of_documents]
    matrix = np.log(matrix / matrix.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages, np.log(documents / max(documents.sum(), 1)),
        np.hstack([matrix, np.zeros((len(languages), 1))]), sizes,
    )


def predict(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, the probability of that language.

    Columns of these names that ``docs`` has already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        fitted = shared.value
        known = texts.notna().to_numpy() & bool(fitted.languages)
        sums = np.zeros((len(fitted.languages), len(texts)))
        for number, starts, grams in hashed_ngrams(texts.where(known, ""), fitted.sizes, fitted.log_probabilities.shape[1] - 1):
            inside = starts < len(grams)
            for language, logs in enumerate(fitted.log_probabilities):
                np.add.at(sums[language], number[inside], np.add.reduceat(logs[grams], starts[inside]))
        if not fitted.languages:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": np.zeros(len(texts))})
        sums += fitted.priors[:, None]
        best = sums.argmax(axis=0)
        score = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
        names = np.array(fitted.languages, dtype=object)[best]
        return pd.DataFrame({"lang_pred": np.where(known, names, UNDETERMINED), "score": np.where(known, score, 0.0)})

    readable = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    kept = [F.col(name) for name in docs.columns if name not in ("lang_pred", "score")]
    return docs.select(F.struct(*kept).alias("row"), classify(readable).alias("language")).select("row.*", "language.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: a third of them, by id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_documents(docs: DataFrame) -> LanguageModel:
    """The classifier fitted on the labelled documents that are not held out."""
    return train(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict(rows, train_on_documents(docs)).drop("text")

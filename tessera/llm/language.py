"""Language identification by the nearest of several centroids per language.

A text is a vector of letter n-grams: runs of two, three and four bytes of its
UTF-8 form, with A-Z lower-cased and everything that is no letter turned into
a space.  N-grams are hashed to a fixed number of dimensions, weighted by
TF-IDF and scaled to unit length.  The training texts of each language are
split into clusters, since one language may be written in several ways, and a
text gets the language of the centroid with the largest cosine.  A text further from it than nearly all
training texts of that language is marked as rejected.

Document frequencies come from all training rows.  The centroids are fitted on
at most ``PER_LANGUAGE`` texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.learning import held_out, sample_per_class
from tessera.llm.words import fold_case, text_slices

DIMENSIONS = 4096
PER_LANGUAGE = 1_000
CENTROIDS = 4
SLICE_ROWS = 256

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed n-gram counts, one row per text of a slice."""
    texts = len(offsets) - 1
    text = np.repeat(np.arange(texts, dtype=np.int64), np.diff(offsets))
    # Three spaces behind every text keep its last n-grams apart from the next text.
    place = np.arange(len(data)) + 3 * text
    padded = np.full(len(data) + 3 * texts + 4, 32, np.uint8)
    padded[place] = np.where(_LETTER[data], fold_case(data), np.uint8(32))
    four = np.ndarray((len(padded) - 3,), dtype="<u4", buffer=padded.data, strides=(1,))[place]
    row = text * DIMENSIONS
    counts = np.zeros(texts * DIMENSIONS)
    for length in (2, 3, 4):
        gram = four & np.uint32((1 << 8 * length) - 1)
        slot = (gram * np.uint32(2654435761) + np.uint32(length * 40503)) * np.uint32(2246822519) >> np.uint32(20)
        counts += np.bincount(row + slot, minlength=texts * DIMENSIONS)
    return counts.reshape(texts, DIMENSIONS)


def _unit_rows(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = (np.log1p(counts) * idf).astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of frequencies per task; the last entry counts the texts."""
    total = np.zeros(DIMENSIONS + 1, np.int64)
    for batch in batches:
        for piece in text_slices(batch.column(0), slice_rows=SLICE_ROWS):
            total[:-1] += (ngram_counts(piece.data, piece.offsets) > 0).sum(0)
            total[-1] += piece.last - piece.first
    yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64()))], ["df"])


def _fit_language(idf: np.ndarray, clusters: int, reject_share: float):
    """Spherical k-means over the sampled texts of one language."""
    def run(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        column = pa.array(texts.sort_values("id")["text"], pa.string())
        x = np.concatenate([_unit_rows(ngram_counts(p.data, p.offsets), idf) for p in text_slices(column, slice_rows=SLICE_ROWS)])
        # Start from texts far from each other.
        centers = [x.mean(0)]
        for _ in range(min(clusters, len(x)) - 1):
            centers.append(x[np.argmin(np.max(x @ np.array(centers).T, axis=1))])
        centers = np.array(centers)
        for _ in range(12):
            near = np.argmax(x @ centers.T, axis=1)
            centers = np.array([x[near == k].sum(0) if (near == k).any() else c for k, c in enumerate(centers)])
            centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
        reach = float(np.quantile(np.max(x @ centers.T, axis=1), reject_share))
        return pd.DataFrame({"lang": key[0], "center": [c.astype("<f4").tobytes() for c in centers], "reach": reach})
    return run


@dataclass
class LanguageModel:
    """Centroids with their languages, and the least cosine a text of each usually has."""

    languages: list[str]
    centers: np.ndarray
    reach: np.ndarray
    idf: np.ndarray


def fit_languages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = PER_LANGUAGE, clusters: int = CENTROIDS,
                  reject_share: float = 0.002) -> LanguageModel:
    """Learn from the rows that are not held out and have a text and a language."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).alias("lang"))
    known = rows.where(~held_out(F.col("id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    summed = (known.select("text").mapInArrow(_document_frequencies, "df array<bigint>")
              .select(F.posexplode("df").alias("slot", "n")).groupBy("slot").agg(F.sum("n").alias("n")).collect())
    df = np.zeros(DIMENSIONS + 1)
    for r in summed:
        df[r.slot] = r.n
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 0.1
    picked = F.broadcast(sample_per_class(known, "lang", per_language, "id"))
    fitted = (known.join(picked, ["id", "lang"], "left_semi").groupBy("lang")
              .applyInPandas(_fit_language(idf, clusters, reject_share), "lang string, center binary, reach double")
              .collect())
    fitted.sort(key=lambda r: (r.lang, r.center))
    return LanguageModel([r.lang for r in fitted],
                         np.array([np.frombuffer(r.center, "<f4") for r in fitted]).reshape(-1, DIMENSIONS),
                         np.array([r.reach for r in fitted]), idf)


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode())


def _predictor(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            for piece in text_slices(batch.column(1), slice_rows=SLICE_ROWS):
                x = _unit_rows(ngram_counts(piece.data, piece.offsets), model.idf)
                # Row by row, so that a text's score does not depend on the texts beside it.
                near = np.einsum("rd,cd->rc", x, model.centers)
                cosine = np.concatenate([near, np.full((len(x), 1), -2, np.float32)], axis=1)
                best = np.argmax(cosine, axis=1)
                for k in range(len(x)):
                    text = piece.data[piece.offsets[k]:piece.offsets[k + 1]]
                    plain = text[:64]  # most texts show a letter at once; the others are read whole
                    if not (_LETTER[plain] & (plain < 128)).any() and not _has_letter(text.tobytes()):
                        best[k] = len(names) - 1
                unknown = best == len(names) - 1
                score = np.where(unknown, 0, np.clip(cosine[np.arange(len(x)), best], 0, 1)).astype(float)
                far = unknown | (score < np.append(model.reach, 2)[best])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(x)), pa.array(names[best], pa.string()),
                     pa.array(score), pa.array(far)], ["id", "lang_pred", "score", "rejected"])
    return run


def predict_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score, rejected)``, one row per row of ``docs``, from the text alone.

    ``score`` is the cosine to the nearest centroid.  A text that is null or
    has no letter, and every text if nothing could be learned, gets ``und``
    with score 0 and is rejected.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_predictor(model), f"id {id_type}, lang_pred string, score double, rejected boolean") \
        .withColumnRenamed("id", id_col)

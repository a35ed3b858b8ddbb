"""Language identification with a bidirectional recurrent network over bytes.

A gated layer reads each 128-byte window forwards, another backwards; a
softmax over both states labels every byte position with a language, and the
mean over all positions of a text is the document's probability of each
language.  The network is small, trained in numpy by backpropagation through
time, and travels to the tasks with the job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.gru import Adam, gru_backward, gru_forward, gru_states, init_gru
from mercato.llm.text import id_remainder, read_table, slices, text_bytes

WINDOW = 128
UNITS = 8
PAD = 256
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the weights of both layers and of the softmax."""

    languages: tuple[str, ...]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    out: dict[str, np.ndarray]


def excerpts(documents: DataFrame, per_language: int, pieces: int = 16) -> DataFrame:
    """Windows from all over ``per_language`` texts of each language, picked by hash.

    A text is cut into ``pieces`` equal parts, each of which gives a window from
    anywhere in it; texts too short for that are used whole.
    """
    length = F.col("length")
    parts = F.least(F.ceil(length / WINDOW), F.lit(pieces))
    spare = F.greatest(length / parts - WINDOW, F.lit(0))
    chance = lambda k: F.pmod(F.xxhash64("pick", k), F.lit(1 << 20)) / (1 << 20)
    start = lambda k: F.floor(k * length / parts + chance(k) * spare)
    window = lambda k: F.substr("text", (start(k) + 1).cast("int"), F.least(F.ceil(length / parts), F.lit(WINDOW)).cast("int"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "drawn"))
    return (
        documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumns({"pick": F.xxhash64("text"), "length": F.length("text")})
        .select("lang", "pick", F.transform(F.sequence(F.lit(0), parts - 1), window).alias("drawn"))
        .withColumn("nth", first)
        .where(F.col("nth") <= per_language)
        .select("lang", F.explode("drawn").alias("text"))
    )


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into (windows, WINDOW) symbols padded with ``PAD``, and the text of each window."""
    sizes = np.diff(bounds)
    per_text = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = bounds[:-1][text] + nth * WINDOW
    at = starts[:, None] + np.arange(WINDOW)
    symbols = np.full(at.shape, PAD, np.int64)
    inside = at < bounds[1:][text][:, None]
    symbols[inside] = data[at[inside]]
    return symbols, text


def fit_language_model(
    documents: DataFrame, per_language: int = 300, steps: int = 300, batch: int = 128, seed: int = 7
) -> LanguageModel | None:
    """Train on (text, lang) rows; None where no row has both.

    The network learns from windows of at most ``per_language`` texts of each
    language, so what reaches the caller's process is bounded by the number of
    languages and not by the corpus.
    """
    rows = sorted((r.lang, r.text) for r in excerpts(documents, per_language).toLocalIterator())
    if not rows:
        return None
    languages = tuple(sorted({lang for lang, _ in rows}))
    data, bounds = text_bytes(pa.array([text for _, text in rows]))
    symbols, text = windows(data, bounds)
    labels = np.array([languages.index(lang) for lang, _ in rows])[text]
    by_language = [np.flatnonzero(labels == k) for k in range(len(languages))]
    rng = np.random.default_rng(seed)
    fw, bw = init_gru(rng, 257, UNITS), init_gru(rng, 257, UNITS)
    out = {"V": rng.normal(0, 0.1, (len(languages), 2 * UNITS)).astype(np.float32), "b": np.zeros((len(languages), 1), np.float32)}
    adams = [Adam(fw), Adam(bw), Adam(out)]
    start = np.zeros((UNITS, batch), np.float32)
    for step in range(steps):
        picked = np.array([rng.choice(by_language[k]) for k in rng.integers(0, len(languages), batch)])
        seen = symbols[picked].T
        real = (seen != PAD)[:, None, :]
        f_states, f_kept = gru_forward(fw, seen, start)
        b_states, b_kept = gru_forward(bw, seen[::-1], start)
        states = np.concatenate([f_states, b_states[::-1]], axis=1)
        error = position_probabilities(out, states)
        error[:, labels[picked], np.arange(batch)] -= 1
        error *= real / np.float32(real.sum())
        d_states = np.matmul(out["V"].T, error)
        grads = [
            gru_backward(fw, d_states[:, :UNITS], f_kept),
            gru_backward(bw, d_states[::-1, UNITS:], b_kept),
            {"V": np.einsum("tlb,thb->lh", error, states), "b": error.sum(axis=(0, 2))[:, None]},
        ]
        for adam, grad in zip(adams, grads, strict=True):
            adam.step(grad, 0.02 * (1 - step / steps) + 0.001)
    return LanguageModel(languages, fw, bw, out)


def position_probabilities(out: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    """Softmax over languages at each of the (steps, units, rows) ``states``."""
    scores = np.matmul(out["V"], states)
    scores += out["b"]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def document_probabilities(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(texts, languages) mean probability over all byte positions; zeros for empty texts."""
    symbols, text = windows(data, bounds)
    total = np.zeros((len(bounds) - 1, len(model.languages)))
    for at in range(0, len(symbols), 4096):
        seen = np.ascontiguousarray(symbols[at : at + 4096].T)
        start = np.zeros((UNITS, seen.shape[1]), np.float32)
        states = np.concatenate(
            [gru_states(model.forward, seen, start), gru_states(model.backward, seen[::-1], start)[::-1]], axis=1
        )
        labelled = position_probabilities(model.out, states)
        labelled *= (seen != PAD)[:, None, :]
        np.add.at(total, text[at : at + 4096], labelled.sum(axis=0).T)
    return total / np.maximum(np.diff(bounds), 1)[:, None]


def label_languages(documents: DataFrame, model: LanguageModel | None, carry: list[str] | None = None) -> DataFrame:
    """Predicted language and its probability for each row's whole ``text``.

    Returns ``document`` (a struct of the columns ``carry``, by default all),
    ``lang_pred`` and ``score``.  Texts that are NULL, empty or without a
    letter are ``und`` with score 0, as is every text without a model.
    Repeated rows are labelled one by one and alike.
    """
    names = carry or documents.columns
    text = [] if "text" in names else [F.col("text")]  # a carried text reaches the tasks once
    kept = F.struct(*[F.col(f"`{c}`") for c in names]).alias("document")
    rows = documents.select(kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), *text)
    schema = T.StructType([rows.schema["document"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def label(batches):
        for batch in batches:
            document = batch.column("document")
            text = batch.column("text") if len(batch.columns) == 3 else document.field("text")
            rows = pa.RecordBatch.from_arrays([document, batch.column("has_letter"), text], names=["document", "has_letter", "text"])
            for part in slices([rows], max_bytes=1 << 19):
                without = ~part.column("has_letter").to_numpy(zero_copy_only=False)
                data, bounds = text_bytes(part.column("text").take(pa.array(np.arange(part.num_rows), mask=without)))
                names, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if model is not None and len(data):
                    p = document_probabilities(model, data, bounds)
                    some = np.diff(bounds) > 0
                    names[some] = np.array(model.languages, object)[p[some].argmax(axis=1)]
                    score[some] = np.clip(p[some].max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays([part.column("document"), pa.array(names, pa.string()), pa.array(score)], names=schema.names)

    return rows.mapInArrow(label, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    ``held_out`` marks the quarter (by CRC-32 of the id) never learnt from.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = fit_language_model(documents.where(~held_out).select("text", "lang"))
    labelled = label_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model, ["doc_id", "held_out"])
    return labelled.select("document.*", "lang_pred", "score")

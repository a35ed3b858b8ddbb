"""Log-likelihood of whole documents under a gated recurrent word model.

The network reads word after word and predicts the next in two steps, first
its class and then the word within the class, so that no step weighs the whole
vocabulary.  Documents run side by side in lanes; a lane's state is carried
from window to window until its document ends.  Training reads all documents
whole, in many tasks whose weights are averaged.  Words outside the model's
vocabulary form one class, in which they are as likely as they are frequent in
the training documents.

Counts of all training words stay in a Spark table.  Words with at least one
in a million tokens (at most a million words) travel to the tasks; the tokens
of rarer ones are joined to their counts.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.gru import Adam, gru_backward, gru_forward, gru_states, init_gru
from mercato.llm.lines import regrouped
from mercato.llm.text import NON_SPACE, HashSet, distinct_in_text, id_remainder, read_table, slices, text_bytes, word_counts, words
from mercato.session import stored

UNITS = 16
CLASS_WORDS = 64
MODEL_WORDS = 32 * CLASS_WORDS
END, RARE = 0, 1  # symbols and classes; words follow
WINDOW = 32
LANES = 512
TOKENS_AT_ONCE = 2_000_000
COMMON = 1_000_000
SMOOTHING = 0.1
ROUNDS = 4  # of training; the weights are averaged after each
TRAINING_LANES = 128
TASK_TOKENS = 500_000  # a task with fewer learns too little before the weights are averaged
LEAST_STEPS = 700  # of training on a small table, over all rounds
WARM_UP = 20
COMBINED = 16  # copies of the weights that are averaged in one place


@dataclass
class Counts:
    """Counts of the training tokens: the common words' own, and totals."""

    common: HashSet
    n: np.ndarray  # by common word
    symbol: np.ndarray  # by common word: its place in the model's vocabulary, or RARE
    tokens: int
    types: int
    ends: int

    def base_scale(self) -> float:
        """log10 of what each smoothed count is divided by."""
        return float(np.log10(self.tokens + SMOOTHING * (self.types + 1)))

    def rare_scale(self) -> float:
        """The same for words outside the model's vocabulary alone."""
        own = self.symbol > RARE
        return float(np.log10(self.tokens - self.ends - self.n[own].sum() + SMOOTHING * (self.types - own.sum() + 1)))


def corpus_counts(counted: DataFrame, ends: int) -> Counts:
    """Totals of the table (word, n), with the words that are common."""
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, types = total[0] + ends, total[1] + (ends > 0)
    common = counted.where(F.col("n") * COMMON >= tokens).toPandas().sort_values(["n", "word"], ascending=[False, True])
    hashes = common.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    symbol = np.full(len(hashes), RARE, np.int64)
    symbol[:MODEL_WORDS] = np.arange(min(MODEL_WORDS, len(hashes))) + 2
    return Counts(HashSet(hashes), common.n.to_numpy(np.int64)[order], symbol[order], tokens, types, ends)


def lanes(symbols: np.ndarray, bounds: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole documents laid end to end in up to ``most`` lanes of similar length.

    Returns the symbols as (steps, lanes), padded with END, and each one's document, -1 for padding.
    """
    sizes = np.diff(bounds)
    width = int(min(most, max(1, sizes.sum() // sizes.max())))
    ends = [(0, lane) for lane in range(width)]
    at = np.zeros(len(sizes), np.int64)
    lane_of = np.zeros(len(sizes), np.int64)
    for text in np.argsort(-sizes, kind="stable"):
        at[text], lane_of[text] = ends[0]
        heapq.heapreplace(ends, (ends[0][0] + int(sizes[text]), ends[0][1]))
    steps = max(end for end, _ in ends)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(symbols)) - bounds[:-1][text] + at[text], lane_of[text]
    laid, owner = np.full((steps, width), END, np.int64), np.full((steps, width), -1, np.int64)
    laid[place], owner[place] = symbols, text
    return laid, owner


def class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols > RARE, (symbols - 2) // CLASS_WORDS + 2, symbols)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=0)
    return x - np.log(np.exp(x).sum(axis=0))


def predict(out: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray, grads: bool = False):
    """Natural log-probability of each target (``states`` are its columns); with ``grads`` also the loss gradients."""
    classes = class_of(targets)
    by_class = log_softmax(out["C"] @ states + out["c"])
    score = by_class[classes, np.arange(len(targets))]
    if grads:
        error = np.exp(by_class)
        error[classes, np.arange(len(targets))] -= 1
        g = {"C": error @ states.T, "c": error.sum(axis=1, keepdims=True), "V": np.zeros_like(out["V"]), "v": np.zeros_like(out["v"])}
        d_states = out["C"].T @ error
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(2, len(out["C"]) + 1))
    for k in np.flatnonzero(np.diff(edges)):
        own, rows = order[edges[k] : edges[k + 1]], slice(k * CLASS_WORDS, (k + 1) * CLASS_WORDS)
        within = log_softmax(out["V"][rows] @ states[:, own] + out["v"][rows])
        word = targets[own] - 2 - k * CLASS_WORDS
        score[own] += within[word, np.arange(len(own))]
        if grads:
            error = np.exp(within)
            error[word, np.arange(len(own))] -= 1
            g["V"][rows], g["v"][rows] = error @ states[:, own].T, error.sum(axis=1, keepdims=True)
            d_states[:, own] += out["V"][rows].T @ error
    return (score, g, d_states) if grads else score


def first_weights(counts: Counts, seed: int = 3) -> tuple[dict, dict]:
    """Random weights of the layer, and of the output, which starts from the words' frequencies."""
    rng = np.random.default_rng(seed)
    n_classes = 2 + MODEL_WORDS // CLASS_WORDS
    layer = init_gru(rng, MODEL_WORDS + 2, UNITS)
    out = {"C": rng.normal(0, 0.1, (n_classes, UNITS)), "c": np.zeros((n_classes, 1)), "V": rng.normal(0, 0.1, (MODEL_WORDS, UNITS)), "v": np.zeros((MODEL_WORDS, 1))}
    out = {k: v.astype(np.float32) for k, v in out.items()}
    own = counts.symbol > RARE
    out["v"][counts.symbol[own] - 2, 0] = np.log(counts.n[own])
    return layer, out


def train(layer: dict, out: dict, adams: list[Adam], symbols: np.ndarray, bounds: np.ndarray, rate: float, least: int) -> None:
    """Truncated backpropagation through time over whole texts, again from their start until ``least`` steps are made."""
    laid, owner = lanes(symbols, bounds, TRAINING_LANES)
    inputs = np.vstack([np.full((1, laid.shape[1]), END), laid[:-1]])
    while True:
        state = np.zeros((UNITS, laid.shape[1]), np.float32)
        for at in range(0, len(laid), WINDOW):
            seen, wanted, real = inputs[at : at + WINDOW], laid[at : at + WINDOW], owner[at : at + WINDOW].ravel() >= 0
            states, kept = gru_forward(layer, seen, state, END)
            state = states[-1]
            flat = states.transpose(1, 0, 2).reshape(UNITS, -1)
            _, g_out, d_flat = predict(out, flat[:, real], wanted.ravel()[real], grads=True)
            d_states = np.zeros_like(flat)
            d_states[:, real] = d_flat
            scale = np.float32(1 / real.sum())
            d_states = d_states.reshape(UNITS, len(seen), -1).transpose(1, 0, 2) * scale
            now = rate * min(1.0, (adams[0].steps + 1) / WARM_UP)
            adams[0].step(gru_backward(layer, d_states, kept, END), now)
            adams[1].step({k: v * scale for k, v in g_out.items()}, now)
        if adams[0].steps >= least:
            return


def fit_model(training: DataFrame, counts: Counts) -> tuple[dict, dict]:
    """Weights of the layer and the output, learnt from every whole ``text`` of ``training``.

    In each round, tasks train copies of the weights on their own texts, and the
    copies are averaged by their tokens.  The rounds share out a large table
    between them; a small one is read whole in each.
    """
    layer, out = first_weights(counts)
    if not counts.tokens:
        return layer, out
    shares = ROUNDS if counts.tokens >= ROUNDS * TASK_TOKENS else 1
    tasks = max(1, counts.tokens // shares // TASK_TOKENS)

    for turn in range(ROUNDS):
        rate = 0.015 * (1 - turn / ROUNDS) + 0.0005

        def trained(batches, layer=layer, out=out, rate=rate):
            layer, out = ({k: v.copy() for k, v in w.items()} for w in (layer, out))
            adams, tokens, waiting = [Adam(layer), Adam(out)], 0, []

            def learn():
                symbols, sizes = (np.concatenate(x) for x in zip(*waiting, strict=True))
                waiting.clear()
                train(layer, out, adams, symbols, np.concatenate([[0], np.cumsum(sizes)]), rate, LEAST_STEPS // ROUNDS)
                return len(symbols)

            for part in slices(batches):
                symbols, bounds, _ = model_symbols(part.column("text"), counts)
                waiting.append((symbols, np.diff(bounds)))
                if sum(len(w[0]) for w in waiting) >= TOKENS_AT_ONCE:
                    tokens += learn()
            if waiting:
                tokens += learn()
            if tokens:
                yield _weights_row(tokens, np.concatenate([v.ravel() for v in (*layer.values(), *out.values())]))

        share = training.where(F.pmod(F.xxhash64("text"), F.lit(shares)) == turn % shares).select("text").coalesce(tasks)
        copies = share.mapInArrow(trained, "tokens long, weights binary")
        if tasks > COMBINED:
            copies = copies.repartition(COMBINED).mapInArrow(_averaged, "tokens long, weights binary")
        for batch in _averaged(copies.toArrow().to_batches()):
            flat, at = np.frombuffer(batch.column("weights")[0].as_py(), np.float32), 0
            layer, out = dict(layer), dict(out)
            for w in (layer, out):
                for k, v in w.items():
                    w[k], at = flat[at : at + v.size].reshape(v.shape), at + v.size
    return layer, out


def _weights_row(tokens: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([tokens], pa.int64()), pa.array([weights.astype(np.float32).tobytes()], pa.binary())], names=["tokens", "weights"])


def _averaged(batches):
    """One row with the mean of all rows' weights, by their tokens; none without rows."""
    tokens, total = 0, 0.0
    for batch in batches:
        for n, weights in zip(batch.column("tokens").to_pylist(), batch.column("weights"), strict=True):
            tokens, total = tokens + n, total + n * np.frombuffer(weights.as_py(), np.float32).astype(np.float64)
    if tokens:
        yield _weights_row(tokens, total / tokens)


def model_symbols(texts: pa.Array, counts: Counts) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Symbols of all texts, one END after each, where each text's start, and (hashes, bounds, common word or -1) of their words."""
    hashes, bounds = words(*text_bytes(texts), NON_SPACE)
    at, which = counts.common.find(hashes)
    common = np.full(len(hashes), -1, np.int64)
    common[at] = which
    symbol = np.full(len(hashes) + len(texts), RARE, np.int64)
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), np.diff(bounds))
    symbol[place[at]] = counts.symbol[which]
    symbol[bounds[1:] + np.arange(len(texts))] = END
    return symbol, bounds + np.arange(len(texts) + 1), (hashes, bounds, common)


def text_scores(layer: dict, out: dict, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text's symbols, rare words as their class."""
    laid, owner = lanes(symbols, bounds, LANES)
    total = np.zeros(len(bounds) - 1)
    state, last = np.zeros((UNITS, laid.shape[1]), np.float32), np.full((1, laid.shape[1]), END)
    window = max(WINDOW, 16384 // laid.shape[1])
    for at in range(0, len(laid), window):
        wanted, text = laid[at : at + window], owner[at : at + window].ravel()
        states = gru_states(layer, np.vstack([last, wanted[:-1]]), state, END)
        state, last, real = states[-1], wanted[-1:], text >= 0
        flat = states.transpose(1, 0, 2).reshape(UNITS, -1)
        total += np.bincount(text[real], predict(out, flat[:, real], wanted.ravel()[real]), len(total))
    return total


def log_likelihoods(documents: DataFrame, training: DataFrame) -> DataFrame:
    """log10-probability of each row's whole ``text``, learnt from the texts of ``training``.

    Tokens are words between white space, A-Z in lower case, and one end.
    Returns ``document`` (a struct of all columns but ``text``), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (by smoothed frequency alone) and ``score`` (by the model).  NULL and empty
    texts are a single end; repeated rows score alike; without training
    documents, all words are equally unknown.
    """
    counted = stored(word_counts(training, NON_SPACE, per_document=False))
    counts = corpus_counts(counted, training.count())
    layer, out = fit_model(training, counts)
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document")
    rows = documents.select(kept, "text")
    log_n = np.log10(np.append(counts.n, 0) + SMOOTHING)  # the last one for words that are not common
    end_score, unseen = float(np.log10(counts.ends + SMOOTHING)), float(np.log10(SMOOTHING))

    def score(batches):
        task, done, waiting = TaskContext.get().partitionId(), 0, []
        for part in slices(batches):
            symbols, bounds, found = model_symbols(part.column("text"), counts)
            waiting.append((part.column("document"), symbols, np.diff(bounds), *_by_counts(found, counts, log_n)))
            if sum(len(w[1]) for w in waiting) >= TOKENS_AT_ONCE:
                yield from _scored(waiting, layer, out, task, done)
                done, waiting = done + sum(len(w[0]) for w in waiting), []
        if waiting:
            yield from _scored(waiting, layer, out, task, done)

    kind = rows.schema["document"].dataType.simpleString()
    scored = stored(rows.mapInArrow(score, f"document {kind}, row long, n_tokens long, n_known long, counted double, outside double, n_outside long, model double, word array<long>, times array<long>"))
    tokens = scored.select("row", F.explode(F.arrays_zip("word", "times")).alias("t")).select("row", "t.word", "t.times")
    rare = (
        tokens.join(regrouped(counted.where(F.col("n") * COMMON < counts.tokens)), "word")
        .groupBy("row")
        .agg(F.sum(F.col("times") * (F.log10(F.col("n") + SMOOTHING) - unseen)).alias("more"), F.sum("times").alias("seen"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("word", "times").join(rare, "row", "left").select(
        "document",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0)) + int(counts.ends > 0)).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + more + end_score - F.col("n_tokens") * counts.base_scale()).alias("base_score"),
        (F.col("model") + F.col("outside") + more - F.col("n_outside") * counts.rare_scale()).alias("score"),
    )


def _by_counts(found: tuple, counts: Counts, log_n: np.ndarray) -> tuple:
    """What each text's words add to its scores by their counts, and its words that are not common, with their counts."""
    hashes, bounds, common = found
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    n, own = len(bounds) - 1, log_n[common]
    outside = np.append(counts.symbol, RARE)[common] == RARE
    rare = np.flatnonzero(common < 0)
    first, times = distinct_in_text(hashes[rare], text[rare])
    sums = [np.bincount(text, own, n) + 0.0, np.bincount(text[outside], own[outside], n) + 0.0, np.bincount(text[outside], minlength=n)]
    return np.bincount(text[common >= 0], minlength=n), *sums, np.bincount(text[rare][first], minlength=n), hashes[rare][first].view(np.int64), times


def _scored(waiting: list[tuple], layer: dict, out: dict, task: int, done: int):
    """Rows of the documents gathered so far."""
    columns = list(zip(*waiting, strict=True))
    symbols, sizes, known, counted, outside, n_outside, n_rare, rare, times = (np.concatenate(c) for c in columns[1:])
    model = text_scores(layer, out, symbols, np.concatenate([[0], np.cumsum(sizes)])) / np.log(10)
    ends = pa.array(np.concatenate([[0], np.cumsum(n_rare)]), pa.int32())
    row = (task << 40) + done + np.arange(len(sizes))
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (rare, times)]
    arrays = [pa.concat_arrays(columns[0]), *map(pa.array, (row, sizes, known, counted, outside, n_outside, model)), *lists]
    yield pa.RecordBatch.from_arrays(arrays, names=["document", "row", "n_tokens", "n_known", "counted", "outside", "n_outside", "model", "word", "times"])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learnt from nine tenths of them (by CRC-32 of the id)."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 10) == 0
    scored = log_likelihoods(documents.select("doc_id", held_out.alias("held_out"), "text"), documents.where(~held_out).select("text"))
    return scored.select("document.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")

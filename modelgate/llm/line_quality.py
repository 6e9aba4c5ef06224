"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The model scores a line by its own shape and by that
of its neighbours, and two lines in a row by whether they agree. Forward and
backward sums give the chance that each line is good; a document's quality is
their mean, weighted by length, put on the scale of the training labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelgate.llm.tables import written
from modelgate.llm.text_arrays import word_pieces

SAMPLE = 4000        # labelled documents to learn from
SEGMENT = 64         # lines of a training chain; longer documents make several
SAMPLE_LINES = 256   # lines to learn from in each of them
_STEPS, _RATE, _PENALTY = 100, 0.1, 1e-3
# Kinds of bytes whose share in a line matters, as a square root to bring out rare ones.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"|\\/_=+~^<>[]{}", b"#$%&*@")
_KIND_OF = bytes(next((i + 1 for i, kind in enumerate(_KINDS) if c in kind), 0) for c in range(256))
_FEATURES = len(_KINDS) + 5


def line_features(texts: pa.Array):
    """Lines with words, of a text column: their text, length in bytes, and features."""
    owner, length, features = [], [], []
    for rows, words in word_pieces(texts):
        if not len(words.starts):
            continue
        # A line break or a new text before a word starts a line.
        breaks = np.flatnonzero(words.data == 10)
        line_of = np.searchsorted(breaks, words.starts)
        text_of = np.repeat(np.arange(len(words.counts)), words.counts)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(line_of) > 0) | (np.diff(text_of) > 0)]))
        n_words = np.diff(np.append(new, len(words.starts)))
        start, end = words.starts[new], words.ends[np.append(new[1:], len(words.starts)) - 1]
        size = end - start
        kinds = np.frombuffer(words.data.tobytes().translate(_KIND_OF), np.uint8)
        shares = []
        for kind in range(1, len(_KINDS) + 1):
            before = np.concatenate([[0], np.cumsum(kinds == kind)])
            shares.append(np.sqrt((before[end] - before[start]) / size))
        hashes = words.hashes()
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
        again[new] = False
        repeated = np.add.reduceat(again.astype(np.int64), new) / n_words
        own = np.stack([*shares, repeated, np.log1p(size) / 5, np.log1p(n_words) / 3, size / n_words / 10,
                        np.ones(len(new))], axis=1)
        owner.append(text_of[new] + rows.start)
        length.append(size)
        features.append(own)
    if not owner:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, _FEATURES))
    return np.concatenate(owner), np.concatenate(length), np.concatenate(features)


def with_neighbours(features: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Add the features of the line before and after in the same chain, zero at its ends."""
    same = (chain[1:] == chain[:-1])[:, None]
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1] * same, features[1:] * same
    return np.hstack([features, before, after])


@dataclass
class LineModel:
    """Weights of a good line, scores of (bad, good) pairs in a row, the document scale, and the
    quality of texts without words."""

    weights: np.ndarray
    pairs: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    wordless: float = 0.5


def _softsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def chances(model: LineModel, x: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is good, and expected number of each pair of labels in a row.

    All chains advance together, one line at a time.
    """
    emission = np.stack([np.zeros(len(x)), x @ model.weights], axis=1)
    start = np.flatnonzero(np.concatenate([np.ones(min(1, len(chain)), bool), chain[1:] != chain[:-1]]))
    length = np.diff(np.append(start, len(chain)))
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    alive = [int(np.searchsorted(-length, -t, "left")) for t in range(1, int(length.max(initial=0)))]
    forward, backward = emission.copy(), np.zeros_like(emission)
    for t, n in enumerate(alive, 1):
        at = start[:n] + t
        forward[at] += _softsum(forward[at - 1][:, :, None] + model.pairs, 1)
    for t, n in reversed(list(enumerate(alive, 1))):
        at = start[:n] + t
        backward[at - 1] = _softsum(model.pairs + (emission[at] + backward[at])[:, None, :], 2)
    both = forward + backward
    total = _softsum(both, 1)
    inner = np.flatnonzero(chain[1:] == chain[:-1]) + 1
    pair = forward[inner - 1][:, :, None] + model.pairs + (emission[inner] + backward[inner])[:, None, :]
    return np.exp(both[:, 1] - total), np.exp(pair - total[inner][:, None, None]).sum(axis=0)


def document_means(good: np.ndarray, length: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Mean chance of the lines of each of ``n`` documents by length; NaN without lines."""
    weight = np.bincount(owner, length, n)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.bincount(owner, good * length, n) / weight


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _fit_lines(x: np.ndarray, y: np.ndarray, chain: np.ndarray) -> LineModel:
    """Weights that make the line labels ``y`` likeliest, with a small penalty (Adam)."""
    inner = np.flatnonzero(chain[1:] == chain[:-1]) + 1
    seen = np.bincount(y[inner - 1] * 2 + y[inner], minlength=4).reshape(2, 2)
    values = np.zeros(x.shape[1] + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, _STEPS + 1):
        good, pairs = chances(LineModel(values[:-4], values[-4:].reshape(2, 2)), x, chain)
        slope = np.concatenate([x.T @ (y - good), (seen - pairs).ravel()]) / max(1, len(x)) - _PENALTY * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values += _RATE * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(values[:-4], values[-4:].reshape(2, 2))


def fit(owner: np.ndarray, length: np.ndarray, features: np.ndarray, labels: np.ndarray) -> LineModel:
    """Fit the model to documents with ``labels`` 0 and 1, whose lines are sorted by ``owner``.

    Every line takes the label of its document.
    """
    line = np.arange(len(owner)) - np.searchsorted(owner, owner)
    chain = owner * (1 << 32) + line // SEGMENT
    x = with_neighbours(features, chain)
    spread = x.std(axis=0) + 1e-3
    model = _fit_lines(x / spread, labels[owner], chain)
    model.weights /= spread
    odds = _log_odds(document_means(chances(model, x, chain)[0], length, owner, len(labels)))
    known = ~np.isnan(odds)
    a, b = 1.0, 0.0
    for _ in range(500):                    # a slope and an offset on the log-odds
        miss = labels[known] - 1 / (1 + np.exp(-(a * odds[known] + b)))
        a, b = a + 0.1 * ((miss * odds[known]).mean() - _PENALTY * a), b + 0.5 * miss.mean()
    return LineModel(model.weights, model.pairs, (float(a), float(b)))


def spread_segments(owner: np.ndarray, most: int = SAMPLE_LINES) -> np.ndarray:
    """Which lines, sorted by ``owner``, to keep so that each owner has at most ``most``: whole segments, evenly spread."""
    segment = (np.arange(len(owner)) - np.searchsorted(owner, owner)) // SEGMENT
    held = segment[np.searchsorted(owner, owner, "right") - 1] + 1
    wanted = np.minimum(held, most // SEGMENT)
    return segment * wanted // held != (segment - 1) * wanted // held


def learn(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample: int = SAMPLE) -> LineModel | None:
    """Fit the model to at most ``sample`` labelled documents, chosen by a hash of their ids.

    The driver receives features of at most ``SAMPLE_LINES`` lines of each. Texts without words have
    no line to judge, so they get the share of good ones among them, drawn towards the share of all
    texts where few are labelled. None without labelled texts that have words.
    """
    chosen = written(labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
                     .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
                     .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample), "labelled")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    def describe(batches):
        for batch in batches:
            owner, length, features = line_features(batch["text"])
            kept = spread_segments(owner)
            # A text without words is one line of length 0.
            wordless = np.setdiff1d(np.arange(batch.num_rows), owner)
            owner = np.concatenate([owner[kept], wordless])
            length = np.concatenate([length[kept], np.zeros(len(wordless), np.int64)])
            features = np.concatenate([features[kept], np.zeros((len(wordless), _FEATURES))])
            ids, labels = (batch[c].to_numpy() for c in ("id", "label"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner]), pa.array(labels[owner]), pa.array(length),
                 pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), _FEATURES).cast(pa.list_(pa.float64()))],
                ["id", "label", "length", "features"])

    id_type = texts.schema["id"].dataType.simpleString()
    lines = texts.mapInArrow(describe, f"id {id_type}, label int, length long, features array<double>").toArrow()
    none = lines.filter(pc.equal(lines["length"], 0))["label"].to_numpy()
    lines = lines.filter(pc.greater(lines["length"], 0))
    if not lines.num_rows:
        return None
    ids = lines["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    _, first, owner = np.unique(ids[order], return_index=True, return_inverse=True)
    features = lines["features"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    labels = lines["label"].to_numpy()[order][first]
    model = fit(owner, lines["length"].to_numpy()[order], features[order], labels)
    overall = (labels.sum() + none.sum()) / (len(labels) + len(none))
    model.wordless = float((none.sum() + overall) / (len(none) + 1))
    return model


def score_documents(documents: DataFrame, model: LineModel | None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Quality of every document from 0 to 1: ``doc_id, score``.

    Null texts and texts without words score what the model learned of such texts. Without
    a model every document scores 0.5. Repeated rows keep a row each.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return docs.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))

    def score(batches):
        for batch in batches:
            owner, length, features = line_features(batch["text"])
            good, _ = chances(model, with_neighbours(features, owner), owner)
            odds = _log_odds(document_means(good, length, owner, batch.num_rows))
            scores = 1 / (1 + np.exp(-(model.scale[0] * odds + model.scale[1])))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.nan_to_num(scores, nan=model.wordless))], ["id", "score"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def document_quality(documents: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id",
                     text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score all documents with a model of the labels that meet ``learn_from``."""
    model = learn(documents, labels.filter(learn_from), id_col, text_col, label_col)
    return score_documents(documents, model, id_col, text_col)

"""Stored models: lookup of deployed and candidate versions, and scoring.

Scoring uses three plans, picked by how many models a query needs:

* one model (the deployed version of a named model): its weights are
  collected (one row, a few KB) and compiled into the plan as literals;
* one model per row (the model bound to each stream): the needed models are
  counted, and when few enough they are broadcast and each Arrow batch is
  scored with one matrix product per model it holds; a larger set is joined
  to the rows on ``(model_name, version)`` and each Arrow batch is scored with
  the arrays beside its rows;
* every model against every row (evaluating all stored versions): models and
  rows are cut into blocks, each pair of blocks is multiplied in NumPy by one
  task and emits only per-class counts, so the product of models and rows is
  never materialised and no model passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.csv_codec import event_decoder
from ..functions.images import IMAGE_WIDTH
from ..functions.linear import LinearModel
from .joins import join_in_shares
from .registry import DEPLOYED, current_stages, versions_in_stage

MODEL_COLUMNS = ("model_name", "version", "classes", "n_features", "weights", "intercepts")

# Models and rows that one task multiplies at a time. A block weighs 10 MB of
# weights (10 classes x 64 features) and 10 MB of features. Every block of one side
# is sent to every block of the other, so larger blocks mean less to shuffle.
MODELS_PER_BLOCK = 4000
ROWS_PER_BLOCK = 20_000


def model_versions(stage_log: DataFrame, stage: str) -> DataFrame:
    """Per model, the highest version whose current stage is ``stage``."""
    return versions_in_stage(current_stages(stage_log), stage).select("model_name", "version")


def load_stored_model(stage_log: DataFrame, model_store: DataFrame, model_name: str,
                      stage: str = DEPLOYED) -> LinearModel:
    """Collect the stored model of ``model_name``'s highest version in ``stage``.

    Only one model row crosses to the driver.
    """
    version = (model_versions(stage_log.filter(F.col("model_name") == model_name), stage))
    rows = (model_store.filter(F.col("model_name") == model_name)
            .join(version, ["model_name", "version"])
            .select("model_path", *MODEL_COLUMNS).limit(2).collect())
    if not rows:
        raise LookupError(f"no stored {stage.lower()} version of {model_name}")
    return LinearModel.from_row(rows[0])


def _matrix(table, column: str, *shape: int) -> np.ndarray:
    """A list column whose lists have one length, as an array of ``shape`` per row."""
    return pc.list_flatten(table[column]).to_numpy().reshape(len(table), *shape)


_CONFUSION_SCHEMA = "model_name string, version bigint, label bigint, prediction bigint, n_rows bigint"
# Models and rows of one matrix product: its scores (2 MB for 10 classes) stay in the processor's cache.
_TILE_MODELS, _TILE_ROWS = 50, 1000


# Pairs of a model and a row that are scored again in double precision at a time: 5 MB of weights.
_CLOSE_PAIRS = 1000


def _best_classes(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Place of the highest score of each model (``w``: models, classes, features) for each column of ``x``.

    Single precision is twice as fast and settles nearly all rows. Those with two scores closer to the
    best than its rounding error are scored again in double precision. Ties go to the earlier class.
    """
    m, k, d = w.shape
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (w.transpose(1, 0, 2).reshape(k * m, d).astype(np.float32) @ x.astype(np.float32)).reshape(k, m, -1)
        # Rounding error of two scores at most, from the lengths of both vectors.
        size = np.sqrt((w * w).sum(axis=2).max(initial=0)) * np.sqrt((x * x).sum(axis=0))
        slack = np.where(size < 1e30, 2 * (d + 3) * 2.0 ** -24 * size + 1e-30, np.inf).astype(np.float32)
        near = (scores >= scores.max(axis=0) - slack).view(np.uint8)
    place = np.zeros(near.shape[1:], dtype=np.min_scalar_type(k))
    n_near = place + near[0]
    for c in range(1, k):
        n_near += near[c]
        place += near[c] * place.dtype.type(c)
    # Scores that are not finite have no class near the best, or all.
    model, row = np.nonzero(n_near != 1)
    for at in range(0, len(model), _CLOSE_PAIRS):
        i, j = model[at:at + _CLOSE_PAIRS], row[at:at + _CLOSE_PAIRS]
        place[i, j] = (w[i] @ x.T[j][:, :, None])[:, :, 0].argmax(axis=1)
    return place


def _block_confusions(models: pa.Table, rows: pa.Table) -> pa.Table:
    """Count the ``(label, prediction)`` pairs of every model over every row of two blocks."""
    models, rows = models.combine_chunks(), rows.combine_chunks()
    found = []
    if len(models) and len(rows):
        labels, y = np.unique(rows["label"].to_numpy(), return_inverse=True)
        # A last feature of 1 carries the intercept.
        x = np.vstack([_matrix(rows, "features", -1).T, np.ones(len(rows))])
        n_classes = pc.list_value_length(models["classes"]).to_numpy()
        for k in np.unique(n_classes):
            alike = models.filter(pa.array(n_classes == k))
            for start in range(0, len(alike), _TILE_MODELS):
                tile = alike.slice(start, _TILE_MODELS)
                m = len(tile)
                w = np.concatenate([_matrix(tile, "weights", k, len(x) - 1), _matrix(tile, "intercepts", k, 1)], axis=2).astype(np.float64)
                counts = np.zeros(m * len(labels) * k, dtype=np.int64)
                for at in range(0, len(rows), _TILE_ROWS):
                    # Place of each row's pair among the counts of each model.
                    pair = _best_classes(w, x[:, at:at + _TILE_ROWS]) + (np.arange(m)[:, None] * len(labels) + y[at:at + _TILE_ROWS]) * k
                    counts += np.bincount(pair.ravel(), minlength=len(counts))
                model, label, cls = np.nonzero(counts.reshape(m, len(labels), k))
                found.append(pa.table({
                    "model_name": tile["model_name"].take(pa.array(model)), "version": tile["version"].take(pa.array(model)),
                    "label": labels[label], "prediction": _matrix(tile, "classes", k)[model, cls], "n_rows": counts[counts > 0]}))
    schema = pa.schema([("model_name", pa.string()), *((c, pa.int64()) for c in ("version", "label", "prediction", "n_rows"))])
    return pa.concat_tables([t.cast(schema) for t in found]) if found else schema.empty_table()


def confusion_by_model(spark: SparkSession, rows: DataFrame, models: DataFrame,
                       label: str = "label", features: str = "features") -> DataFrame:
    """Count ``(label, prediction)`` pairs of every model over every row.

    ``models`` has the model store columns. Returns ``model_name, version,
    label, prediction, n_rows``. Blocks of models meet blocks of rows, so a
    task holds one of each, whatever the number of models and rows.
    """
    weights = models.select("model_name", F.col("version").cast("bigint").alias("version"),
                            F.col("classes").cast("array<bigint>").alias("classes"), "weights", "intercepts")
    n_models, n_rows = weights.count(), rows.count()
    if not n_models or not n_rows:
        return spark.createDataFrame([], _CONFUSION_SCHEMA)
    m, r = math.ceil(n_models / MODELS_PER_BLOCK), math.ceil(n_rows / ROWS_PER_BLOCK)
    block = lambda df, n: F.pmod(F.xxhash64(*df.columns), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = weights.withColumn("_m", block(weights, m)).withColumn("_r", every(r))
    right = (rows.select(F.col(label).cast("bigint").alias("label"), F.col(features).cast("array<double>").alias("features"),
                         block(rows, r).alias("_r")).withColumn("_m", every(m)))
    # More partitions than pairs of blocks: few tasks get several pairs. Few pairs need more room to spread evenly.
    parts = m * r * (8 if m * r < 100 else 2)
    deal = lambda df: df.repartition(parts, "_m", "_r").groupBy("_m", "_r")
    return (deal(left).cogroup(deal(right)).applyInArrow(_block_confusions, _CONFUSION_SCHEMA)
            .groupBy("model_name", "version", "label", "prediction").agg(F.sum("n_rows").alias("n_rows")))


# Largest number of models shipped to every task for per-row scoring. Each is
# 2.6 KB (10 x 64 weights in single precision), so this bounds the broadcast near 50 MB;
# beyond it, rows are joined to their model's arrays instead, which costs far more a row.
MAX_BROADCAST_MODELS = 20_000


# Rows of a batch that one model needs for a matrix product of its own. Fewer are scored together with
# those of other models, by copies of their weights.
_ROWS_PER_PRODUCT = 8


def _score_by_key(table, keys, kept, features, out, keep_unscored):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, stacks = table.value
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(pa.Table.from_batches([batch]), features, -1).astype(np.float64)
            codes = np.zeros(len(batch), dtype=np.int64)
            for k in keys:
                column = pc.dictionary_encode(batch.column(k), null_encoding="encode")
                codes = codes * len(column.dictionary) + column.indices.to_numpy()
            _, first, code, n_alike = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            named = zip(*(batch.column(k).take(pa.array(first)).to_pylist() for k in keys))
            # Stack of each row's model and its place there.
            stack, place = np.array([places.get(key, (-1, -1)) for key in named]).T[:, code]
            pred = np.zeros(len(batch), dtype=np.int64)
            # Rows of one model are neighbours in this order.
            order = np.argsort(code, kind="stable")
            order = order[(n_alike[code] >= _ROWS_PER_PRODUCT)[order] & (stack >= 0)[order]]
            for at in np.split(order, np.flatnonzero(np.diff(code[order])) + 1) if len(order) else ():
                classes, w, b = (a[place[at[0]]] for a in stacks[stack[at[0]]])
                pred[at] = classes[np.argmax(x[at] @ w.T + b, axis=1)]
            for i, (classes, w, b) in enumerate(stacks):
                rest = np.flatnonzero((stack == i) & (n_alike[code] < _ROWS_PER_PRODUCT))
                for at in np.split(rest, range(1000, len(rest), 1000)):
                    scores = (w[place[at]].astype(np.float64) @ x[at][:, :, None])[:, :, 0] + b[place[at]]
                    pred[at] = classes[place[at], scores.argmax(axis=1)]
            found = stack >= 0
            scored = pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(pred, mask=~found)], names=[*kept, out])
            yield scored if keep_unscored or found.all() else scored.filter(pa.array(found))
    return run


def _score_attached(kept, features, out):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            pred = np.zeros(len(table), dtype=np.int64)
            n_classes = pc.fill_null(pc.list_value_length(table["classes"]), 0).to_numpy()
            for k in np.unique(n_classes[n_classes > 0]):
                at = np.flatnonzero(n_classes == k)
                rows = table.take(pa.array(at))
                x = _matrix(rows, features, -1, 1).astype(np.float64)
                scores = (_matrix(rows, "weights", k, x.shape[1]).astype(np.float64) @ x)[:, :, 0] + _matrix(rows, "intercepts", k)
                pred[at] = _matrix(rows, "classes", k)[np.arange(len(at)), scores.argmax(axis=1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(pred, mask=n_classes == 0)], names=[*kept, out])
    return run


def _score_decoded(score, kept, features, out):
    """Score the events that have features; the others keep their payload and get no prediction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has = batch.column(features).is_valid()
            for scored in score(iter([batch.filter(has)])):
                columns = [pa.nulls(len(scored), pa.string()) if c == "payload" else scored.column(c) for c in (*kept, out)]
                yield pa.RecordBatch.from_arrays([*columns, pa.repeat(True, len(scored))], names=[*kept, out, "decodes"])
            rest = batch.filter(pc.invert(has))
            yield pa.RecordBatch.from_arrays([*(rest.column(c) for c in kept), pa.nulls(len(rest), pa.int64()), pa.repeat(False, len(rest))],
                                             names=[*kept, out, "decodes"])
    return run


def predict_by_key(df: DataFrame, models: DataFrame, keys=("model_name", "version"),
                   features: str = "features", out: str = "prediction", keep_unscored: bool = False,
                   width: int = IMAGE_WIDTH, keep_undecoded: bool = False) -> DataFrame:
    """Score each row with the model named by its ``keys`` columns.

    Rows without a model drop, or get a null prediction with ``keep_unscored``.
    Without a ``features`` column, rows are events with a ``payload``, which is decoded in the
    same pass (images of ``width`` numbers): those that don't decode drop, and ``label`` is added.
    With ``keep_undecoded`` every event stays: ``decodes`` tells whether it decodes, and only one that
    doesn't keeps its ``payload``.

    Returns the columns of ``df`` with ``out`` in place of ``features``. All of
    them travel through Python, so pass only those that are needed.

    ``models`` holds the model store columns keyed by ``keys``. Up to
    ``MAX_BROADCAST_MODELS`` are broadcast, rows stay where they are, and every
    Arrow batch is scored with one matrix product per model it contains. Larger
    model sets are joined to the rows, which are scored a batch at a time as well.
    """
    keys = list(keys)
    decode, decoded = (lambda batches: batches), df.schema
    if features not in df.columns:
        decode, decoded = event_decoder(df, width=width, keep_payload=keep_undecoded, keep_invalid=keep_undecoded)
    kept = [f for f in decoded.fields if f.name != features]
    names = [f.name for f in kept]
    schema = T.StructType(kept + [T.StructField(out, T.LongType())])
    finish = lambda score: score
    if keep_undecoded:
        keep_unscored = True
        schema = T.StructType([*schema.fields, T.StructField("decodes", T.BooleanType())])
        finish = lambda score: _score_decoded(score, names, features, out)
    arrays = models.select(*keys, "classes", "weights", "intercepts")
    held = arrays.limit(MAX_BROADCAST_MODELS + 1).toArrow()
    if len(held) > MAX_BROADCAST_MODELS:
        rows = df if features in df.columns else df.mapInArrow(decode, decoded)
        attached = join_in_shares(rows, arrays.dropDuplicates(keys), keys, "left" if keep_unscored else "inner")
        return attached.mapInArrow(finish(_score_attached(names, features, out)), schema)
    # Models with the same number of classes make one stack of arrays.
    places, stacks = {}, []
    n_classes = pc.list_value_length(held["classes"]).to_numpy()
    for k in np.unique(n_classes):
        alike = held.filter(pa.array(n_classes == k)).combine_chunks()
        places |= {key: (len(stacks), i) for i, key in enumerate(zip(*(alike[c].to_pylist() for c in keys)))}
        stacks.append((_matrix(alike, "classes", k).astype(np.int64), _matrix(alike, "weights", k, -1), _matrix(alike, "intercepts", k)))
    shared = df.sparkSession.sparkContext.broadcast((places, stacks))
    score = finish(_score_by_key(shared, keys, names, features, out, keep_unscored))
    return df.mapInArrow(lambda batches: score(decode(batches)), schema)

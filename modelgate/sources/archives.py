"""Image array archives.

An archive holds image arrays (``x_train``, ``x_test``) and the label arrays
that match them (``y_train``, ``y_test``). Stored as rows, one per image
array, each array is flat and row-major, image after image. Expanding them
gives one labelled image per row; an array whose label count or size does
not match is reported and not expanded.

``read_npz_archives`` turns ``.npz`` files into such rows with Spark's
``binaryFile`` source, decoding each file inside a task.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_SCHEMA = ("file_name string, array_key string, first long, n_images int, height int, width int, "
                "images array<double>, labels array<int>, problem string")
_ROW_SCHEMA = pa.schema([("file_name", pa.string()), ("array_key", pa.string()), ("first", pa.int64()), ("n_images", pa.int32()),
                         ("height", pa.int32()), ("width", pa.int32()), ("images", pa.list_(pa.float64())),
                         ("labels", pa.list_(pa.int32())), ("problem", pa.string())])
IMAGES_PER_ROW = 1000


def chunk_status(chunks: DataFrame) -> DataFrame:
    """Per chunk: label and pixel counts, expected pixels and ``ok``/``short_labels``/``bad_size``."""
    n_labels = F.size("labels")
    n_pixels = F.size("images")
    expected = F.col("n_images") * F.col("height") * F.col("width")
    status = (F.when((n_labels == F.col("n_images")) & (n_pixels == expected), "ok")
              .when(n_labels < F.col("n_images"), "short_labels")
              .otherwise("bad_size"))
    return chunks.select("chunk_id", "file_name", "array_key",
                         n_labels.cast("int").alias("n_labels"), n_pixels.cast("int").alias("n_pixels"),
                         expected.cast("int").alias("expected_pixels"), status.alias("status"))


def consistent(chunks: DataFrame) -> DataFrame:
    """Chunks whose label count and image size match ``n_images``."""
    hw = F.col("height") * F.col("width")
    return chunks.filter((F.size("labels") == F.col("n_images"))
                         & (F.size("images") == F.col("n_images") * hw))


def chunk_labels(chunks: DataFrame) -> DataFrame:
    """One row per image label of the consistent chunks, without touching the pixels."""
    return consistent(chunks).select("chunk_id", "file_name", "array_key",
                                     F.explode("labels").alias("label"))


def split_of(array_key) -> F.Column:
    key = F.col(array_key) if isinstance(array_key, str) else array_key
    return F.regexp_replace(key, r"^x_", "")


def expand_chunks(chunks: DataFrame) -> DataFrame:
    """One row per image of every consistent chunk: ``chunk_id, pos, split, label, pixels``.

    Each image is sliced out before the explode, so the generator emits
    small rows and never copies the whole chunk array per image. The work
    stays with the task holding the chunk.
    """
    hw = F.col("height") * F.col("width")
    # Whole pixels stay integers; archives of float images keep their fractions.
    pixel = chunks.schema["images"].dataType.elementType.simpleString()
    pixel = pixel if pixel in ("float", "double") else "int"
    per_image = F.transform(
        "labels",
        lambda lab, i: F.struct(i.cast("int").alias("pos"), lab.cast("int").alias("label"),
                                F.transform(F.slice("images", i * hw + 1, hw),
                                            lambda p: p.cast(pixel)).alias("pixels")))
    return (consistent(chunks)
            .select("chunk_id", "file_name", "array_key", F.inline(per_image))
            .select("chunk_id", "file_name", "array_key", "pos",
                    split_of("array_key").alias("split"), "label", "pixels"))


def _open_array(archive: zipfile.ZipFile, key: str):
    """An array of an archive as (shape, dtype, open file), read up to its first value."""
    file = archive.open(f"{key}.npy")
    version = np.lib.format.read_magic(file)
    header = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
    shape, by_column, dtype = header(file)
    if dtype.hasobject or by_column and len(shape) > 1:
        raise ValueError(f"array {key} holds objects or is not stored row by row")
    return shape, dtype, file


def _array_rows(archive: zipfile.ZipFile, key: str, images_per_row: int) -> Iterator[dict]:
    """An image array in rows of at most ``images_per_row`` images, each read only when it is due."""
    y_key = key.replace("x", "y", 1)
    labels = np.zeros(0, np.int32)
    if f"{y_key}.npy" in archive.namelist():
        _, dtype, file = _open_array(archive, y_key)
        labels = np.frombuffer(file.read(), dtype).astype(np.int32)
    shape, dtype, file = _open_array(archive, key)
    n, (height, width) = (shape[0] if shape else 0), [*shape[1:3], 1, 1][:2]
    common = {"array_key": key, "height": height, "width": width}
    problem = "flat_images" if len(shape) < 3 else "short_labels" if len(labels) < n else "long_labels" if len(labels) > n else None
    if problem or not n:
        yield common | {"first": 0, "n_images": n, "images": [], "labels": labels, "problem": problem}
        return
    size = int(np.prod(shape[1:]))
    for first in range(0, n, images_per_row):
        count = min(images_per_row, n - first)
        pixels = np.frombuffer(file.read(count * size * dtype.itemsize), dtype).astype(np.float64)
        yield common | {"first": first, "n_images": count, "images": pixels, "labels": labels[first:first + count], "problem": None}


def read_npz_archives(spark: SparkSession, path: str, glob: str = "*.npz", images_per_row: int = IMAGES_PER_ROW) -> DataFrame:
    """Rows of up to ``images_per_row`` images from ``.npz`` archives under ``path``, one file per task.

    Arrays are unpacked piece by piece, so one may be far larger than memory; only the packed
    file has to fit (Spark reads files of up to 2 GB whole). ``first`` is the place of a row's
    first image in its array. Labels come from the ``y`` array named like the ``x`` array. An
    array that is flat, or whose labels are not as many as its images, gives one row without
    images that names the ``problem``.
    """
    def unpack(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content.as_buffer())) as archive:
                    keys = sorted(n.removesuffix(".npy") for n in archive.namelist() if n.startswith("x"))
                    for row in (row for key in keys for row in _array_rows(archive, key, images_per_row)):
                        yield pa.RecordBatch.from_pylist([row | {"file_name": name.as_py()}], _ROW_SCHEMA)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    rows = files.mapInArrow(unpack, CHUNK_SCHEMA)
    return rows.withColumn("chunk_id", F.xxhash64("file_name", "array_key", "first"))

"""CSV events as column expressions.

Stream events carry one CSV record each. Decoding and encoding are written as
built-in string expressions rather than a CSV library so that they are exact
about quoting (a relay must not change a payload) and work on streaming input.
Images, 64 numbers each, are decoded in Arrow batches instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .images import DECIMAL, IMAGE_WIDTH, image_body_pattern, is_valid_image

# One CSV field: a quoted field with doubled quotes inside, or unquoted text
# without commas or quotes. The possessive repeat keeps no way back for each
# character, so a field of any length fits the stack.
FIELD = r'"(?:[^"]|"")*+"|[^,"]*'
TWO_FIELDS = rf"^({FIELD}),({FIELD})\z"
ONE_FIELD = rf"^({FIELD})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote_field(field) -> Column:
    """Text of one CSV field: strip outer quotes and undouble inner quotes."""
    f = _col(field)
    return F.when(f.startswith('"') & (F.length(f) >= 2) & f.endswith('"'),
                  F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
                  ).otherwise(f)


def quote_field(value, quote_pattern: str = r'[,"\r\n]') -> Column:
    """Encode one value as a CSV field, quoting only when ``quote_pattern`` matches.

    Null encodes to an empty field.
    """
    v = _col(value)
    return (F.when(v.isNull(), F.lit(""))
            .when(v.rlike(quote_pattern), F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"')))
            .otherwise(v))


def encode_label_img(label, img) -> Column:
    """One ``label,img`` event: label as a float (``7`` gives ``7.0``), img quoted when needed."""
    lab = F.coalesce(_col(label).cast("float").cast("string"), F.lit(""))
    return F.concat(lab, F.lit(","), quote_field(img))


def valid_event_pattern(width: int = IMAGE_WIDTH) -> str:
    """Regex of a decodable ``label,img`` event.

    The label is empty or a decimal number, the image a valid packed image,
    each optionally wrapped in double quotes. Valid fields hold no commas or
    quotes, so this single pattern accepts exactly the records that parse as
    two CSV fields with a usable label and image.
    """
    image = image_body_pattern(width)
    label = rf'(?:{DECIMAL}|"{DECIMAL}"|""|)'
    return rf'^{label},(?:{image}|"{image}")\z'


def _numbers(texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """Decimal numbers as ``kind``; those too large for it are infinite."""
    try:
        return texts.cast(kind)
    except pa.ArrowInvalid:  # such as a plus sign or a bare fraction
        number = np.float32 if kind == pa.float32() else float
        with np.errstate(over="ignore"):
            return pa.array([None if t is None else number(t) for t in texts.to_pylist()], kind)


def _decode_batch(payload: pa.Array, pattern: str, width: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Places of the decodable events of a batch, and their labels and images."""
    at = np.flatnonzero(pc.fill_null(pc.match_substring_regex(payload, pattern), False))
    # No field of these has quotes or commas inside.
    fields = pc.list_flatten(pc.split_pattern(pc.replace_substring(payload.take(pa.array(at)), '"', ""), ","))
    labels, images = fields.take(pa.array(np.arange(0, len(fields), 2))), fields.take(pa.array(np.arange(1, len(fields), 2)))
    x = _numbers(pc.list_flatten(pc.split_pattern(images, " ")), pa.float64()).to_numpy().reshape(-1, width)
    finite = np.isfinite(x).all(axis=1)
    labels = labels.filter(pa.array(finite))
    labels = _numbers(pc.if_else(pc.equal(labels, ""), pa.scalar(None, labels.type), labels), pa.float32())
    x = x[finite]
    return at[finite], labels, pa.ListArray.from_arrays(np.arange(0, x.size + 1, width, dtype=np.int32), x.reshape(-1))


def event_decoder(df: DataFrame, payload: str = "payload", width: int = IMAGE_WIDTH,
                  keep_payload: bool = True, keep_invalid: bool = False):
    """A function that adds ``label`` and ``features`` to Arrow batches of ``df``, and the schema of its result.

    Events that don't decode drop, or get nulls with ``keep_invalid``.
    """
    pattern = valid_event_pattern(width)
    kept = [f for f in df.schema.fields if keep_payload or f.name != payload]
    schema = T.StructType([*kept, T.StructField("label", T.FloatType()), T.StructField("features", T.ArrayType(T.DoubleType()))])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, labels, features = _decode_batch(batch.column(payload), pattern, width)
            columns = [batch.column(name) for name in names[:-2]]
            if keep_invalid:
                place = np.full(len(batch), -1)
                place[at] = np.arange(len(at))
                place = pa.array(place, mask=place < 0)
                labels, features = labels.take(place), features.take(place)
            else:
                columns = [c.take(pa.array(at)) for c in columns]
            yield pa.RecordBatch.from_arrays([*columns, labels, features], names=names)

    return run, schema


def decode_valid_events(df: DataFrame, payload: str = "payload", width: int = IMAGE_WIDTH,
                        keep_payload: bool = True) -> DataFrame:
    """Keep the decodable ``label,img`` events, adding ``label`` (FLOAT or null) and ``features``.

    Events are decoded a batch at a time, which takes a tenth of the time of
    string expressions. All columns of ``df`` travel through Python, so pass
    only those that are needed.
    """
    return df.mapInArrow(*event_decoder(df, payload, width, keep_payload))


def with_payload_issue(df, payload: str = "payload", width: int = IMAGE_WIDTH):
    """Add ``issue``: null for a decodable event, else the first reason that applies.

    Reasons: ``empty``, ``header`` (the first field is the text ``label``),
    ``field_count`` (not two fields), ``bad_label`` (neither empty nor a
    number), ``bad_img`` (not a valid packed image). The fields are cut out
    in one projection and the checks read the resulting columns, so each
    regular expression runs once per event.
    """
    p = F.col(payload)
    cut = df.withColumn("_first", F.regexp_extract(p, rf"^({FIELD})", 1))
    after = F.length("_first") + 1
    cut = cut.withColumn("_rest", F.when(p.substr(after, F.lit(1)) == ",", p.substr(after + 1, F.length(p))))
    fields = (cut.withColumn("_two", F.coalesce(F.col("_rest").rlike(ONE_FIELD), F.lit(False)))
              .withColumn("_label_text", unquote_field("_first"))
              .withColumn("_valid", is_valid_image(unquote_field("_rest"), width)))
    issue = (F.when(p == "", "empty")
             .when(F.col("_label_text") == "label", "header")
             .when(~F.col("_two"), "field_count")
             .when((F.col("_label_text") != "") & ~F.col("_label_text").rlike(rf"^{DECIMAL}\z"), "bad_label")
             .when(~F.col("_valid"), "bad_img"))
    return fields.withColumn("issue", issue).drop("_first", "_rest", "_two", "_label_text", "_valid")


def decode_label_img(df: DataFrame, payload: str = "payload", width: int = IMAGE_WIDTH) -> DataFrame:
    """Every event with ``issue``, ``label`` (FLOAT) and ``features``.

    ``features`` is null exactly when ``issue`` is not; ``label`` is null
    for an empty label field. Only events that don't decode are searched for their issue.
    """
    decoded = df.mapInArrow(*event_decoder(df, payload, width, keep_invalid=True))
    invalid = F.col("features").isNull()
    issues = with_payload_issue(decoded.withColumn("_invalid_payload", F.when(invalid, F.col(payload))), "_invalid_payload", width)
    return issues.withColumn("issue", F.when(invalid, F.col("issue"))).drop("_invalid_payload")


def decode_single_field(payload) -> Column:
    """Text of a one-field record: a leading quote starts a quoted field."""
    p = _col(payload)
    closed = (F.length(p) >= 2) & p.endswith('"')
    inner = F.when(closed, p.substr(F.lit(2), F.length(p) - 2)).otherwise(p.substr(F.lit(2), F.length(p)))
    return F.when(p.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(p)


def encode_single_field(value) -> Column:
    """Encode text as one CSV field, quoting on comma, quote, line break or edge space."""
    return quote_field(value, r'[,"\r\n]|^ | $')

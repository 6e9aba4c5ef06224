"""Labelled and wide CSV files.

* Labelled files have a header and at least ``label`` and ``img`` columns.
  Columns bind by the name in each file's own header, so files whose headers
  list the columns in different orders read the same.
* Wide files have no header: column 0 is the label and every further column
  one pixel.

Cells are read as text; nothing is inferred, so no extra pass over the data
is spent on schema inference, and values such as ``7`` and ``7.0`` keep the
text they were written with until a caller casts them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep cell text exactly: no trimming, doubled-quote escapes.
EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}
# Reading adds a null marker that never occurs in text (NUL), so only a
# missing field reads as null while a quoted empty string stays empty.
EXACT_READ = {**EXACT_TEXT, "nullValue": "\u0000"}


def scan_labelled_csv(spark: SparkSession, path: str | Sequence[str], label: str = "label", features: str = "img",
                      keep: Sequence[str] = (), mode: str = "PERMISSIVE") -> DataFrame:
    """Read headed CSV files and bind ``label``, ``features`` and ``keep`` by name.

    A file's header is its line that holds all these names; other columns may
    stand anywhere between them. A file without such a line fails the query with its
    name. Returns ``*keep, label (BIGINT), img``.
    """
    names = [*keep, label, features]
    paths = [path] if isinstance(path, str) else list(path)
    cells = F.transform(F.split("value", ","), lambda c: F.regexp_replace(c, r'^"|"?\r?\z', ""))
    has_all = F.size(F.array_intersect(cells, F.array(*map(F.lit, names)))) == len(set(names))
    layout = (spark.read.text(paths).select(F.input_file_name().alias("_file"), "value")
              .filter(F.contains("value", F.lit(label))).filter(has_all)
              .groupBy("_file").agg(F.first(cells).alias("_names"))
              .select("_file", F.size("_names").alias("_width"),
                      *[F.array_position("_names", n).cast("int").alias(f"_p{i}") for i, n in enumerate(names)]))
    width = layout.agg(F.max("_width")).first()[0] or len(names)
    schema = ", ".join(f"_c{i} string" for i in range(width))
    raw = spark.read.options(**EXACT_READ).option("mode", mode).schema(schema).csv(paths)
    data = raw.select(F.input_file_name().alias("_file"), F.array(*raw.columns).alias("_cells")).join(layout, "_file", "left")
    problem = F.concat(F.lit(f"no header line with {', '.join(names)} in "), "_file")
    data = data.filter(F.when(F.col("_width").isNull(), F.raise_error(problem).cast("boolean")).otherwise(True))
    out = data.select(*[F.element_at("_cells", F.col(f"_p{i}")).alias(n) for i, n in enumerate(names)])
    is_header = F.array(*[F.col(n).eqNullSafe(F.lit(n)) for n in names])
    return (out.filter(F.exists(is_header, lambda same: ~same))
            .select(*keep, F.col(label).cast("bigint").alias("label"), F.col(features).alias("img")))


def scan_wide_csv(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """Read headerless wide CSV as text cells ``_c0`` (label) .. ``_cN``.

    ``width`` is the number of pixels per row. Without it the widest line sets
    it, at the price of one more pass, and shorter rows end in nulls.
    """
    if width is None:
        commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
        width = spark.read.text(path).agg(F.max(commas)).first()[0] or 0
    schema = ", ".join(f"_c{i} string" for i in range(width + 1))
    return spark.read.options(**EXACT_READ).schema(schema).csv(path)


def scan_wide_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headerless wide CSV of numbers as ``label`` (text, null if empty) and ``cells`` (text, nulls kept).

    Every line keeps all its cells, however many the lines before it had, and a line without
    any value is still a row. No column count is needed and the files are read once.
    """
    fields = F.transform(F.split("value", ",", -1), lambda c: F.nullif(F.trim(F.replace(c, F.lit('"'), F.lit(""))), F.lit("")))
    rows = spark.read.text([path] if isinstance(path, str) else list(path)).select(fields.alias("_f"))
    return rows.select(F.col("_f")[0].alias("label"), F.slice("_f", 2, F.greatest(F.size("_f") - 1, F.lit(0))).alias("cells"))


def wide_cells(df: DataFrame, label: str, cells: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``label`` as text and the pixel cells as ``array<string>`` of base-10 text, nulls kept."""
    as_text = lambda c: F.when(F.col(c).isNotNull(), F.col(c).cast("bigint").cast("string"))
    return df.select(*keep, F.col(label).cast("bigint").cast("string").alias("label"),
                     F.array(*[as_text(c) for c in cells]).alias("cells"))


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write a table as CSV with or without a header; no index column, text kept exactly."""
    df.write.options(**EXACT_TEXT).option("header", str(header).lower()).mode(mode).csv(path)

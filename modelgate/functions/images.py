"""Column expressions for packed images.

A packed image is the pixels of one image as decimal numbers joined by
single spaces. Parsing is strict: a doubled, leading or trailing space, an
empty string, a word, ``nan`` or ``inf``, or the wrong number of tokens all
make the image invalid. Everything here is a built-in Spark expression, so it
runs inside whole-stage code generation on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_WIDTH = 64

# One decimal number as written in a packed image: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Tokens that parse as a number but are not finite, in any letter case.
NON_FINITE = r"(?i)^[+-]?(?:nan|inf|infinity)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_body_pattern(width: int = IMAGE_WIDTH) -> str:
    """Unanchored regex of exactly ``width`` decimal numbers joined by single spaces."""
    return rf"{DECIMAL}(?: {DECIMAL}){{{width - 1}}}"


def valid_image_pattern(width: int = IMAGE_WIDTH) -> str:
    """Regex matching exactly ``width`` decimal numbers joined by single spaces."""
    return rf"^{image_body_pattern(width)}\z"


def all_finite(img) -> Column:
    """False when a decimal number in a packed image is too large for a double.

    Only numbers with an exponent or hundreds of digits can be, so others are not parsed.
    """
    c = _col(img)
    large = F.exists(F.split(c, " "), lambda t: F.abs(t.try_cast("double")) == float("inf"))
    may_be = c.contains("e") | c.contains("E") | ((F.length(c) >= 300) & c.rlike("[0-9]{300}"))
    return ~(may_be & F.coalesce(large, F.lit(False)))


def is_valid_image(img, width: int = IMAGE_WIDTH) -> Column:
    """True when ``img`` is a valid packed image; false for null."""
    c = _col(img)
    return F.coalesce(c.rlike(valid_image_pattern(width)) & all_finite(c), F.lit(False))


def parse_image(img, width: int = IMAGE_WIDTH) -> Column:
    """The image as ``array<double>``, or null when it is not valid."""
    c = _col(img)
    return F.when(is_valid_image(c, width), F.split(c, " ").cast("array<double>"))


def parse_image_strict(img, width: int = IMAGE_WIDTH) -> Column:
    """The image as ``array<double>``; an invalid image fails the query."""
    c = _col(img)
    return F.when(is_valid_image(c, width), F.split(c, " ").cast("array<double>")
                  ).otherwise(F.raise_error(F.concat(F.lit("invalid image: "),
                                                     F.coalesce(c, F.lit("null")))))


def image_issue(label, img, width: int = IMAGE_WIDTH) -> Column:
    """First reason a labelled sample cannot be used, or ``ok``.

    Reasons in order: ``null_label``, ``null_img``, ``empty_img``,
    ``bad_spacing``, ``bad_token``, ``non_finite``, ``wrong_width``.
    """
    lab, c = _col(label), _col(img)
    tokens = F.split(c, " ")
    is_number = lambda t: t.rlike(rf"^{DECIMAL}\z")
    is_non_finite = lambda t: t.rlike(NON_FINITE) | (is_number(t) & ~all_finite(t))
    return (F.when(lab.isNull(), "null_label")
            .when(c.isNull(), "null_img")
            .when(c == "", "empty_img")
            .when(c.rlike("^ | $|  "), "bad_spacing")
            .when(F.exists(tokens, lambda t: ~is_number(t) & ~is_non_finite(t)), "bad_token")
            .when(F.exists(tokens, is_non_finite), "non_finite")
            .when(F.size(tokens) != width, "wrong_width")
            .otherwise("ok"))


def select_label_features(df, label: str = "label", features: str = "img", keep=()):
    """Keep ``label`` and ``features`` by name (renamed ``label`` and ``img``), plus ``keep``."""
    return df.select(*keep, F.col(label).alias("label"), F.col(features).alias("img"))


def pack_array(values) -> Column:
    """Join an array of numbers with single spaces; null elements are dropped.

    Whole numbers print without a fraction, others keep theirs.
    """
    whole = lambda v: F.when(v == F.floor(v), v.cast("bigint").cast("string")).otherwise(v.cast("string"))
    return F.array_join(F.transform(_col(values), whole), " ")


def pack_cells(cells) -> Column:
    """Join the non-null cells with single spaces, in order.

    Missing cells are dropped, so later cells shift left; a row with no cells
    packs to an empty string. Integral values print without a fraction.
    """
    return F.concat_ws(" ", *[_col(c).cast("bigint").cast("string") for c in cells])


def pack_text_cells(cells) -> Column:
    """Join the non-null text cells with single spaces, in order.

    Whole numbers print without a fraction (``255.0`` packs as ``255``), other text stays as it is.
    """
    whole = F.transform(_col(cells), lambda c: F.regexp_replace(c, r"^([+-]?[0-9]+)\.0*\z", "$1"))
    return F.array_join(whole, " ")

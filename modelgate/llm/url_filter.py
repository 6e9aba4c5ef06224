"""URL filter: curated rules first, and a character language-model ratio for the rest.

Two variable-order Markov models are fitted, one to the URLs that the rules
allow and one to those they block. Every context falls back to the next shorter
one in proportion to how many different characters followed it (Witten-Bell
smoothing). A URL is judged by the difference of its two log-likelihoods per
character. The threshold is the value that separates allowed from blocked URLs
best on a fifth of them that the models did not see.

URLs are read over an alphabet of 32 symbols, so the models have a fixed size:
one weight for each sequence of ``ORDER + 1`` symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelgate.llm.tables import written

ORDER = 2
_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0/.-_^"   # digits are 0, other characters _, and ^ comes before a URL
_BASE = len(_SYMBOLS)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path."""

    pattern: str    # such as "example.org/en/"
    verdict: str    # "allow" or "block"

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host):]


def url_part(url: Column, part: int) -> Column:
    """Host (1, in lower case) or path (2) of a URL; empty when it is null or has no ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, _UPPER, _UPPER.lower()) if part == 1 else found


def _matching_rule(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits the row's host and path."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        chosen = F.when(host & F.startswith("path", F.lit(rule.path)), F.lit(value(rule))).otherwise(chosen)
    return chosen


def _with_grams(urls: DataFrame, order: int) -> DataFrame:
    """Add ``grams``: each symbol of host and path with the ``order`` symbols before it, as one number."""
    plain = F.regexp_replace(F.translate(F.lower(F.concat("host", "path")), "123456789", "0" * 9),
                             r"[^a-z0/.\-]", "_")
    symbols = F.transform(F.split(F.concat(F.lit("^" * order), plain), ""),
                          lambda c: F.position(c, F.lit(_SYMBOLS)) - 1)
    ends = F.when(F.size("_symbols") > order, F.sequence(F.lit(order), F.size("_symbols") - 1)).otherwise(
        F.array().cast("array<int>"))
    return urls.withColumn("_symbols", symbols).withColumn("grams", F.transform(
        ends, lambda i: sum(F.get("_symbols", i - back) * _BASE ** back for back in range(order + 1)))).drop("_symbols")


def _model(counts: DataFrame, order: int) -> DataFrame:
    """Log-likelihood difference of every symbol sequence: ``gram, weight``."""
    spark = counts.sparkSession
    shorter = None
    for n in range(order + 1):
        seen = counts.groupBy(F.pmod("gram", F.lit(_BASE ** (n + 1))).alias("gram")).agg(
            F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        level = spark.range(_BASE ** (n + 1)).toDF("gram").join(seen, "gram", "left").fillna(0)
        context = Window.partitionBy(F.floor(F.col("gram") / _BASE))
        if shorter is None:
            level = level.withColumns({"p_allowed": F.lit(1 / _BASE), "p_blocked": F.lit(1 / _BASE)})
        else:
            level = level.withColumn("tail", F.pmod("gram", F.lit(_BASE ** n))).join(shorter, "tail")
        for kind in ("allowed", "blocked"):
            total, kinds = F.sum(kind).over(context), F.sum((F.col(kind) > 0).cast("int")).over(context)
            level = level.withColumn(f"q_{kind}", F.when(
                total > 0, (F.col(kind) + kinds * F.col(f"p_{kind}")) / (total + kinds)).otherwise(F.col(f"p_{kind}")))
        shorter = level.select(F.col("gram").alias("tail"), F.col("q_allowed").alias("p_allowed"),
                               F.col("q_blocked").alias("p_blocked"))
    return shorter.select(F.col("tail").alias("gram"), F.log(F.col("p_allowed") / F.col("p_blocked")).alias("weight"))


def _mean_weight(weights: Column) -> Column:
    """Mean weight of the row's grams; 0 when there are none."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n"))
    return F.aggregate("grams", start,
                       lambda a, g: F.struct((a["sum"] + F.get(weights, g)).alias("sum"), (a["n"] + 1).alias("n")),
                       lambda a: F.when(a["n"] > 0, a["sum"] / a["n"]).otherwise(0.0))


def _scored(urls: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Add ``score`` by looking each gram up in the model, which is one array of fixed size."""
    pairs = F.array_sort(F.collect_list(F.struct("gram", "weight")))
    weights = model.agg(F.transform(pairs, lambda x: x["weight"]).alias("weights"))
    return (_with_grams(urls, order).withColumn("weights", weights.scalar())
            .withColumn("score", _mean_weight(F.col("weights"))).drop("grams", "weights"))


def _best_threshold(scored: DataFrame) -> DataFrame:
    """The score, in hundredths, from which on a URL is rather allowed: one row ``threshold``."""
    steps = scored.groupBy(F.round("score", 2).alias("threshold")).agg(
        F.sum((F.col("rule_verdict") == "allow").cast("int")).alias("allowed"),
        F.sum((F.col("rule_verdict") == "block").cast("int")).alias("blocked"))
    below = Window.orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.orderBy("threshold").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gain = (F.coalesce(F.sum("blocked").over(below), F.lit(0)) / F.greatest(F.sum("blocked").over(total), F.lit(1))
            - F.coalesce(F.sum("allowed").over(below), F.lit(0)) / F.greatest(F.sum("allowed").over(total), F.lit(1)))
    return steps.select("threshold", gain.alias("gain")).agg(
        F.max_by("threshold", F.struct("gain", -F.col("threshold"))).alias("threshold"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               order: int = ORDER) -> DataFrame:
    """Allow or block every URL.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's; the longest one decides. Other URLs are allowed when the models of
    allowed and blocked URLs favour the allowed ones by at least the calibrated
    threshold. The models learn from the distinct URLs that rules decide; without
    any, everything else is allowed.

    Returns the id, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of each
    row. A null URL, or one without ``://``, has an empty host and path and the
    score 0. Repeated rows are kept. The rules are few and become part of the plan.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    parts = urls.select("id", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
    judged = parts.withColumns({"rule": _matching_rule(rules, lambda r: r.pattern),
                                "rule_verdict": _matching_rule(rules, lambda r: r.verdict)})
    known = (judged.filter("rule is not null").select("host", "path", "rule_verdict").distinct()
             .withColumn("held", F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0))
    counts = (_with_grams(known.filter("not held"), order).select("rule_verdict", F.explode("grams").alias("gram"))
              .groupBy("gram").agg(F.sum((F.col("rule_verdict") == "allow").cast("int")).alias("allowed"),
                                   F.sum((F.col("rule_verdict") == "block").cast("int")).alias("blocked")))
    model = written(_model(written(counts, "url_counts"), order), "url_model")
    threshold = written(_best_threshold(_scored(known.filter("held"), model, order)), "url_threshold")
    likely = F.when(F.col("score") >= F.coalesce(threshold.scalar(), F.lit(float("-inf"))), "allow").otherwise("block")
    return (_scored(judged, model, order)
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.coalesce("rule_verdict", likely).alias("verdict"), "score"))

"""URL filter: rules first, a ratio of two character language models for the rest.

Addresses that a rule accepts or rejects train two variable-order Markov
models over characters.  Every string up to the order's length is counted, so
the models grow with the addresses they learn from; each order is smoothed
with the next shorter one, and a context never seen backs off to it.  An
address without a rule is accepted when the difference of both
log-likelihoods per character reaches a threshold calibrated on addresses
that neither model was trained on.

The counts stay in a stored table.  Each distinct string of the addresses is
joined with it once, and the addresses with the result; only the totals and
a histogram of scores reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import small_side, stored

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Padding before the first and after the last character of an address.
_START, _END = "\x02", "\x03"
# Log ratios are summed in whole units of this fraction.
_UNITS = 1e10
# One address in so many is kept from training and used to set the threshold.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """Accept or reject a host with all its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _strings(url: str, order: int) -> Column:
    """All strings of ``order`` characters in column ``url``, padded so that one ends at each character and the end."""
    return F.expr(f"transform(sequence(1, length({url}) - {order - 1}), i -> substring({url}, i, {order}))")


def _padded(url: Column, order: int) -> Column:
    return F.concat(F.lit(_START * (order - 1)), url, F.lit(_END))


def string_counts(labelled: DataFrame, order: int = 5) -> DataFrame:
    """``(gram, accepted, rejected)``: occurrences of each string of up to ``order`` characters.

    ``labelled`` has rows ``(url, accepted)``; every row counts.  Only strings
    of ``order`` characters are counted over the addresses (with map-side
    combining); shorter ones are sums over those that end in them.
    """
    sums = F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
    grams = (labelled.select(F.col("accepted").cast("long").alias("a"), _padded(F.col("url"), order).alias("s"))
             .select(F.col("a").alias("accepted"), (1 - F.col("a")).alias("rejected"),
                     F.explode(_strings("s", order)).alias("gram"))
             .groupBy("gram").agg(*sums))
    shorter = F.explode(F.expr(f"transform(sequence(0, {order}), k -> right(gram, k))"))
    return grams.select(shorter.alias("gram"), "accepted", "rejected").groupBy("gram").agg(*sums)


def log_ratios(grams: DataFrame, counts: DataFrame, order: int = 5) -> DataFrame:
    """``(gram, ratio)``: log ratio of each string's last character given those before it.

    Both models are smoothed order by order.  ``grams`` holds distinct strings
    of ``order`` characters, ``counts`` is a stored result of ``string_counts``.
    """
    total = counts.where(F.col("gram") == "").first()
    seen = {k: small_side(counts.where(F.length("gram") == k), 64) for k in range(1, order + 1)}

    def look_up(rows: DataFrame, key: Column, k: int, yes: str, no: str) -> DataFrame:
        found = seen[k].select(F.col("gram").alias("key"), F.col("accepted").alias(yes), F.col("rejected").alias(no))
        return rows.withColumn("part", key).join(found, F.col("part") == F.col("key"), "left").drop("part", "key")

    out = grams.select("gram", F.lit(1 / 256).alias("p"), F.lit(1 / 256).alias("q"))
    for k in range(1, order + 1):
        if k == 1:
            out = out.withColumns({"of_p": F.lit(total["accepted"] if total else 0),
                                   "of_q": F.lit(total["rejected"] if total else 0)})
        else:
            out = look_up(out, F.expr(f"substring(gram, {order - k + 1}, {k - 1})"), k - 1, "of_p", "of_q")
        out = look_up(out, F.expr(f"right(gram, {k})"), k, "n_p", "n_q")
        out = out.select("gram", *(
            F.when(F.col(f"of_{m}").isNull(), F.col(m))
            .otherwise((F.coalesce(f"n_{m}", F.lit(0)) + 2 * F.col(m)) / (F.col(f"of_{m}") + 2)).alias(m)
            for m in ("p", "q")))
    return out.select("gram", F.log(F.col("p") / F.col("q")).alias("ratio"))


def address_key(url: Column) -> Column:
    """A 128-bit hash that stands for an address in joins."""
    return F.struct(F.xxhash64(url).alias("a"), F.xxhash64(F.lit(1), url).alias("b"))


def score_urls(urls: DataFrame, counts: DataFrame, order: int = 5) -> DataFrame:
    """``(key, score)``: log-likelihood difference per character of each distinct address in column ``url``.

    Ratios are summed as whole numbers, so that the order of rows can't change a score.
    """
    strings = (urls.select("url").distinct()
               .select(address_key(F.col("url")).alias("key"), _padded(F.col("url"), order).alias("s"))
               .select("key", F.explode(_strings("s", order)).alias("gram")))
    ratios = stored(log_ratios(strings.select("gram").distinct(), counts, order)
                    .select("gram", F.round(F.col("ratio") * _UNITS).cast("long").alias("units")), "url-ratios")
    return (strings.join(small_side(ratios, 64), "gram")
            .groupBy("key").agg((F.sum("units") / F.count("units") / _UNITS).alias("score")))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates ``(score, accepted)`` rows by balanced accuracy; 0 without both kinds.

    Scores are counted in steps of 0.01 between -20 and 20, so the histogram
    has a fixed size.
    """
    step = F.round(100 * F.least(F.greatest("score", F.lit(-20.0)), F.lit(20.0))).cast("int")
    counted = (scored.groupBy(step.alias("step"))
               .agg(F.sum(F.col("accepted").cast("long")).alias("yes"),
                    F.sum(1 - F.col("accepted").cast("long")).alias("no"))
               .orderBy("step").collect())
    yes, no = sum(r["yes"] for r in counted), sum(r["no"] for r in counted)
    if not yes or not no:
        return 0.0
    best, cut, below_yes, below_no, last = -1.0, 0.0, 0, 0, counted[0]["step"] - 1
    for r in counted:
        accuracy = (yes - below_yes) / yes + below_no / no
        if accuracy > best:
            best, cut = accuracy, (last + r["step"]) / 200  # halfway between neighbouring scores
        below_yes, below_no, last = below_yes + r["yes"], below_no + r["no"], r["step"]
    return cut


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], order: int = 5) -> DataFrame:
    """Add ``host, path, rule, verdict, score`` to each row of ``pages`` (needs a ``url`` column).

    A rule decides where one fits; elsewhere the models do.  A null or empty
    address is scored as the empty string.  Without any address that a rule
    decides the models know nothing: the score is 0 and the address allowed.
    Columns of ``pages`` with those five names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "score")
    url = F.coalesce(F.col("url"), F.lit(""))
    ruled = (pages.select(url.alias("url"))
             .select("url", matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("v"))
             .where(F.col("v").isNotNull())
             .select("url", (F.col("v") == ALLOW).alias("accepted"),
                     (F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0).alias("held")))
    counts = stored(string_counts(ruled.where(~F.col("held")), order), "url-strings")
    scores = small_side(stored(score_urls(pages.select(url.alias("url")), counts, order), "url-scores"), 32)
    threshold = calibrated_threshold(ruled.where("held").withColumn("key", address_key(F.col("url")))
                                     .join(scores, "key").select("score", "accepted"))
    scores = scores.select(F.col("key").alias("_url_key"), "score")
    judged = (pages.drop(*added)
              .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
              .join(scores, address_key(url) == F.col("_url_key"), "left").drop("_url_key")
              .withColumn("_url_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    own = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    return (judged.withColumns({"rule": F.col("_url_rule.rule"), "verdict": F.coalesce("_url_rule.verdict", own)})
            .drop("_url_rule"))

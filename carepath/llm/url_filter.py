"""URL filter: host and path rules first, then a character language-model ratio.

Two variable-order Markov models of URL characters are counted from the URLs that a rule accepts and
from those that a rule rejects. Each next character is predicted from up to ``order`` characters
before it; shorter contexts smooth longer ones in proportion to how many different characters
followed the context (Witten-Bell). An unruled URL is judged by the mean log-likelihood difference
per character against a threshold calibrated on ruled URLs that were left out of the counts.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.tables import written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_START = "\x02"  # stands before the first character of every URL
_LETTERS = 256  # characters assumed possible after an unknown context


@dataclass(frozen=True)
class UrlRule:
    """Fits a host with all its subdomains, for paths that start with the rule's path."""

    prefix: str
    verdict: str

    @property
    def host(self) -> str:
        return self.prefix.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.prefix.partition("/")[2]

    def fits(self, host: Column, path: Column) -> Column:
        own = (host == self.host) | host.endswith("." + self.host)
        return own & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and for texts without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def apply_rules(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``id``, ``url``, ``host``, ``path``, and ``rule`` and ``verdict`` of the longest fitting rule."""
    host, path = url_parts(F.col(url_col).cast("string"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        host.alias("host"), path.alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.prefix)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.prefix).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return rows.select("*", rule.alias("rule"), verdict.alias("verdict"))


def _windows(url: Column, order: int) -> Column:
    """For every character of the URL, the character after its ``order`` predecessors."""
    padded = F.concat(F.lit(_START * order), url)
    return F.transform(F.sequence(F.lit(1), F.length(url)), lambda i: F.substring(padded, i, F.lit(order + 1)))


def _log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """``gram`` and ``ratio``, the log-likelihood of its last character if accepted less if rejected.

    ``counts`` has for each gram of ``order + 1`` characters how often accepted (``a``) and rejected
    (``r``) URLs contain it.
    """
    scored = counts.select("gram", F.lit(1 / _LETTERS).alias("pa"), F.lit(1 / _LETTERS).alias("pr"))
    for n in range(order + 1):
        tail = F.expr(f"right(gram, {n + 1})")
        grams = counts.groupBy(tail.alias("tail")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        context = F.expr(f"left(tail, {n})")
        totals = grams.groupBy(context.alias("context")).agg(
            F.sum("a").alias("ta"), F.sum("r").alias("tr"),
            F.count_if(F.col("a") > 0).alias("da"), F.count_if(F.col("r") > 0).alias("dr"))
        table = grams.withColumn("context", context).join(totals, "context").drop("context")

        def smoothed(side: str, shorter: str) -> Column:
            weight = F.col(f"t{side}") + F.col(f"d{side}")
            return F.when(weight > 0, (F.col(side) + F.col(f"d{side}") * F.col(shorter)) / weight).otherwise(F.col(shorter))

        scored = (scored.withColumn("tail", tail).join(table, "tail")
                  .select("gram", smoothed("a", "pa").alias("pa"), smoothed("r", "pr").alias("pr")))
    return scored.select("gram", F.log(F.col("pa") / F.col("pr")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The ratio at which the shares of wrongly judged accepted and rejected URLs add up to least.

    ``scored`` has ``verdict`` and ``score``; scores are counted in steps of a hundredth, so that a
    few thousand rows reach the driver at most. Without URLs of both kinds it is 0.
    """
    step = F.round(F.greatest(F.least("score", F.lit(20.0)), F.lit(-20.0)) * 100).cast("int").alias("step")
    rows = scored.groupBy(step).agg(F.count_if(F.col("verdict") == "allow").alias("a"),
                                    F.count_if(F.col("verdict") == "block").alias("b")).orderBy("step").collect()
    allowed, blocked = sum(r.a for r in rows), sum(r.b for r in rows)
    if not allowed or not blocked:
        return 0.0
    best, cut, a, b = 2.0, 0.0, 0, 0
    for here, after in zip(rows, [*rows[1:], None]):
        a, b = a + here.a, b + here.b
        wrong = a / allowed + (blocked - b) / blocked
        if wrong < best and after is not None:
            best, cut = wrong, (here.step + after.step) / 200
    return cut


def judge_urls(pages: DataFrame, rules: list[UrlRule], order: int = 4, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page.

    ``verdict`` is the longest fitting rule's, else ``allow`` if the URL's score reaches the
    calibrated threshold and ``block`` if not. ``score`` is the mean log-likelihood difference per
    character. A null or empty URL has score 0. Repeated rows get equal results.
    """
    ruled = apply_rules(pages, rules, id_col, url_col)
    texts = ruled.where("url <> ''").select("url", "verdict")
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    grams = texts.select(F.explode(_windows(F.col("url"), order)).alias("gram"),
                         (~held_out & F.col("verdict").eqNullSafe("allow")).cast("long").alias("a"),
                         (~held_out & F.col("verdict").eqNullSafe("block")).cast("long").alias("r"))
    counts = written(grams.groupBy("gram").agg(F.sum("a").alias("a"), F.sum("r").alias("r")), "url-grams")
    ratios = written(_log_ratios(counts, order), "url-ratios")
    per_url = (texts.select("url").distinct()
               .select("url", F.explode(_windows(F.col("url"), order)).alias("gram"))
               .join(ratios, "gram").groupBy("url").agg((F.sum("ratio") / F.length("url")).alias("score")))
    scores = written(per_url, "url-scores")
    rows = (ruled.withColumn("text", F.coalesce("url", F.lit(""))).join(scores.withColumnRenamed("url", "text"), "text", "left")
            .withColumn("score", F.coalesce("score", F.lit(0.0))))
    cut = _threshold(rows.where(F.pmod(F.xxhash64("text"), F.lit(5)) == 0))
    judged = F.coalesce("verdict", F.when(F.col("score") >= cut, "allow").otherwise("block"))
    return rows.select("id", "host", "path", "rule", judged.alias("verdict"), "score")

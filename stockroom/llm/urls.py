"""Filtering web addresses by rules and by how they are spelt.

A list of host and path rules decides first. For all other addresses two
character models, one of accepted and one of rejected addresses, give the
chance of each character after the four before it. Chances after short contexts
smooth those after longer ones, so a rare context leans on its ending. An
address is blocked if its mean log ratio between the models falls below a limit,
set so that few accepted addresses would be blocked. Everything is counted and
looked up with DataFrame operations on distinct addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read
from stockroom.session import saved

ORDER = 5  # characters of a gram: the one judged and the four before it
SMOOTHING = 4.0
ACCEPTED_LOST = 0.01  # share of accepted addresses that the limit may block
START = "\u0001" * (ORDER - 1)


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"),
)
#: Words of hosts that the model learns to reject.
REJECTED_WORDS = (
    "bet", "bets", "bingo", "casino", "escort", "jackpot", "loans", "payday", "pills", "poker", "porn", "replica", "roulette",
    "sex", "slots", "viagra", "xxx",
)


def host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A–Z as a–z; else empty."""
    own = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(own, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(rules: Sequence[UrlRule], host: str, path: str) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col(host) == r.host) | F.endswith(F.col(host), F.lit("." + r.host))) & F.startswith(F.col(path), F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def character_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log chance of each gram's last character after the ones
    before it among accepted addresses, less that among rejected ones.
    ``grams`` counts every gram of ``ORDER`` characters in ``accepted`` and ``rejected``."""
    kinds = ("accepted", "rejected")
    chances = None
    for length in range(1, ORDER + 1):
        own = grams.groupBy(F.substring("gram", ORDER + 1 - length, length).alias("gram")).agg(*(F.sum(k).alias(k) for k in kinds))
        own = own.withColumn("context", F.substring("gram", 1, length - 1)).withColumn("ending", F.substring("gram", 2, length - 1))
        contexts = own.groupBy("context").agg(*(F.sum(k).alias(f"{k}_all") for k in kinds))
        joined = own.join(contexts, "context")
        if chances is None:
            joined = joined.select("*", *(F.lit(1 / 256).alias(f"{k}_before") for k in kinds))
        else:
            joined = joined.join(chances.select(F.col("gram").alias("ending"), *(F.col(k).alias(f"{k}_before") for k in kinds)), "ending")
        chances = joined.select(
            "gram", *(((F.col(k) + SMOOTHING * F.col(f"{k}_before")) / (F.col(f"{k}_all") + SMOOTHING)).alias(k) for k in kinds)
        )
    return chances.select("gram", (F.log("accepted") - F.log("rejected")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, rejected_words: Sequence[str] = REJECTED_WORDS,
               accepted_lost: float = ACCEPTED_LOST) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block)
    and ``ratio`` (mean log ratio, negative for addresses like rejected ones)
    for every row of ``pages``.

    The models learn from four fifths of the addresses, picked by a hash: rejected
    are those that a rule blocks or whose host has one of ``rejected_words``, the
    others are accepted. The limit is set on the rest, so that of accepted addresses
    the models have not seen a share of ``accepted_lost`` is blocked. A NULL
    or empty address has no ratio and is allowed. Other columns are ignored.
    """
    pages = pages.select("page_id", F.col("url").cast("string"))
    urls = pages.where("url != ''").select("url").distinct().select(
        "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")
    )
    decided = first_rule(rules, "host", "path")
    worded = F.col("host").rlike(r"(^|[^a-z])(" + "|".join(rejected_words) + r")([^a-z]|$)") if rejected_words else F.lit(False)
    urls = saved(
        urls.select(
            F.monotonically_increasing_id().alias("url_id"), "url",
            (F.coalesce(decided["verdict"] == "block", F.lit(False)) | (decided.isNull() & worded)).alias("rejected"),
            (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held"),
        ),
        "urls",
    )
    padded = F.concat(F.lit(START), F.lower("url"))
    grams = urls.select(
        "url_id", "rejected", "held", padded.alias("padded"), F.explode(F.sequence(F.lit(1), F.char_length("url"))).alias("at")
    ).select("url_id", "rejected", "held", F.col("padded").substr(F.col("at"), F.lit(ORDER)).alias("gram"))
    learned = lambda kind: F.count_if(kind & ~F.col("held"))
    counts = saved(
        grams.groupBy("gram").agg(learned(~F.col("rejected")).alias("accepted"), learned(F.col("rejected")).alias("rejected")), "urls"
    )
    ratios = saved(
        grams.join(character_ratios(counts), "gram").groupBy("url_id", "rejected", "held").agg(F.avg("ratio").alias("ratio"))
        .join(urls.select("url_id", "url"), "url_id").select("url", "rejected", "held", "ratio"),
        "urls",
    )
    limit = ratios.where(~F.col("rejected") & F.col("held")).agg(F.percentile_approx("ratio", accepted_lost, 1000)).first()[0]
    spelt = F.when(F.col("ratio") < F.lit(min(0.0, limit or 0.0)), "block").otherwise("allow")
    return (
        pages.join(ratios.select("url", "ratio"), "url", "left")
        .select("page_id", "ratio", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
        .withColumn("decided", decided)
        .select("page_id", "host", "path", "decided.rule", F.coalesce("decided.verdict", spelt).alias("verdict"), "ratio")
    )


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(read(spark, root, "pages"))

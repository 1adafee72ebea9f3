"""Allow or block web addresses by pattern rules.

Each rule is filed under the rarest of its literal tokens, as counted over the addresses. The tokens
of an address fetch its candidate rules from that index, and only candidates run their regular
expressions. Address rules name a host (with its subdomains) and a path prefix, and the longest
that fits wins. Where none fits, word rules decide: one hit blocks the address, none allows it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Words of gambling, pharmacy and adult sites that block an address.
BLOCKED_WORDS = [
    "adult", "bets", "betting", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn", "sex", "slots",
    "viagra", "warez", "xxx",
]

_ADDRESS_RULE, _WORD_RULE = 1, 0
_RULE_TYPE = "rule string, verdict string, kind int, pattern string, literal string"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_TOKEN = ""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of an address; both empty without ``://`` or for null."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(
    spark: SparkSession, address_rules: list[tuple[str, str]], blocked_words: list[str] | None = None
) -> DataFrame:
    """The rules as a table. ``address_rules`` are pairs of a verdict and ``host/path``."""
    quoted = lambda text: r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
    rows = [
        # A token cut off by the end of the path prefix may go on in the address, so it is no literal.
        (rule, verdict, _ADDRESS_RULE, r"^(?:[^/]*\.)?" + quoted(rule), re.sub(r"[^\W_]+$", "", rule))
        for verdict, rule in address_rules
    ]
    rows += [
        (word, BLOCK, _WORD_RULE, rf"(?i)(?:^|[^\p{{L}}\p{{N}}]){quoted(word)}(?:[^\p{{L}}\p{{N}}]|$)", word)
        for word in (BLOCKED_WORDS if blocked_words is None else blocked_words)
    ]
    return spark.createDataFrame(rows, _RULE_TYPE)


def _tokens(text: Column) -> Column:
    """Distinct letter-digit tokens in lower case, with the empty token under which rules without any are filed."""
    return F.array_distinct(F.concat(F.array(F.lit(_NO_TOKEN)), F.split(F.lower(text), r"[^\p{L}\p{N}]+")))


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """``rules`` with the column ``token``: the literal token that fewest ``addresses`` contain."""
    own = rules.withColumn("token", F.explode(_tokens(F.col("literal"))))
    counted = (
        addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
        .join(F.broadcast(own.select("token").distinct()), "token", "left_semi")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The empty token is in every address, so any literal token is preferred to it.
    cost = F.struct(F.col("token") == _NO_TOKEN, F.coalesce("n", F.lit(0)), F.col("token"))
    return (
        own.join(counted, "token", "left")
        .groupBy("rule", "verdict", "kind", "pattern")
        .agg(F.min_by("token", cost).alias("token"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", output: str = "judged") -> DataFrame:
    """``pages`` with a column ``output``: ``host``, ``path``, ``rule``, ``verdict`` and ``word``.

    ``rule`` is the address rule that decided and ``word`` the blocked word; both are null if none
    did. An address without ``://`` or a null one has no host, fits no rule and is allowed. Of
    equally long rules a blocking one wins, then the last by name. Repeated addresses are judged
    once; a column already named ``output`` is replaced. Only ``url_col`` is shuffled before the join.
    """
    host, path = host_and_path(F.col(url_col))
    addresses = pages.select(F.col(url_col).alias("__url")).distinct().select("__url", F.concat(*host_and_path(F.col("__url"))).alias("address"))
    addresses = addresses.where(F.col("address") != "")
    index = index_rules(rules, addresses)
    rank = F.struct("kind", F.length("rule"), F.col("verdict") == BLOCK, "rule")
    best = (
        addresses.withColumn("token", F.explode(_tokens(F.col("address"))))
        .join(index, "token")
        .where(F.expr("rlike(address, pattern)"))
        .groupBy("__url")
        .agg(F.max_by(F.struct("rule", "verdict", "kind"), rank).alias("__best"))
    )
    is_rule = F.col("__best.kind") == _ADDRESS_RULE
    judged = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.when(is_rule, F.col("__best.rule")).alias("rule"),
        F.coalesce("__best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(~is_rule, F.col("__best.rule")).alias("word"),
    )
    return pages.join(best, F.col(url_col) == F.col("__url"), "left").withColumn(output, judged).drop("__url", "__best")

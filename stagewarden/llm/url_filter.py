"""URL filtering with pattern rules that are indexed by their rarest literal token.

A pattern is matched against the *address*: the URL from its host on, with the host lowercased.

* A leading ``||`` anchors the pattern to the start of the host or of one of its labels.
* ``*`` matches any sequence of characters.
* ``^`` matches one character other than an ASCII letter or digit, or either end of the address.
* Every other character matches literally.

A *token* is a maximal run of ASCII letters and digits. An address can only match a pattern if it
contains all of the pattern's complete literal tokens. Each rule is indexed by the one that occurs
in the fewest addresses of the corpus, and a join on that token selects the few regexes to evaluate.
Rules are an ordinary DataFrame, so even millions of them need no broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.llm.columns import (
    ascii_lower,
    nested_literal,
    null_to_empty,
    row_struct,
)
from stagewarden.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

RULE_SCHEMA = (
    "rule string, pattern string, verdict string, priority int, match_case boolean"
)

_URL_PATTERN = r"(?s)://([^/?#]*)(([^?#]*).*)"
_TOKEN_PATTERN = "[a-z0-9]+"
_WHOLE_TOKEN_PATTERN = f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"
# Added to every address as the fallback join key for rules without a complete literal token.
_WILDCARD_TOKEN = ""


@dataclass(frozen=True)
class Rule:
    """A named URL pattern. If several rules match an address, the highest ``priority`` wins."""

    rule: str
    pattern: str
    verdict: str = BLOCK
    priority: int = 0
    match_case: bool = False


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule that matches the prefix ``path`` on ``host`` and its subdomains.

    Longer site rules take precedence over shorter ones, and all override default-priority rules.
    """
    name = host.lower() + path
    if not path.startswith("/") or set(name) & set("*^?#"):
        raise ValueError(f"{name!r} is not a plain host followed by a path.")
    return Rule(name, f"||{name}", verdict, priority=len(name), match_case=True)


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert ``Rule`` objects to a DataFrame with ``RULE_SCHEMA``."""
    rows = nested_literal(
        [asdict(rule) for rule in rules], f"array<struct<{RULE_SCHEMA}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rows))


def _url_part(url: str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, group)


def _extract_tokens(text: str, token_pattern: str) -> Column:
    tokens = F.regexp_extract_all(ascii_lower(text), F.lit(token_pattern), 0)
    return F.array_append(F.array_distinct(tokens), _WILDCARD_TOKEN)


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    body = F.regexp_replace(pattern, r"^\|\|", "")
    body = F.regexp_replace(body, r"[\\.+?$|(){}\[\]]", r"\\$0")
    body = F.replace(body, F.lit("*"), F.lit(".*"))
    body = F.replace(body, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    flags = F.when(match_case, "(?s)").otherwise("(?si)")
    anchor = F.when(pattern.startswith("||"), r"\A(?:[^/?#]*\.)?").otherwise("")
    return F.concat(flags, anchor, body)


def index_rules(rules: DataFrame, address_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its least frequent ``token`` in the corpus."""
    rule_tokens = rules.where("pattern != ''").select(
        "rule",
        "verdict",
        "priority",
        _pattern_to_regex(F.col("pattern"), F.col("match_case")).alias("regex"),
        F.explode(_extract_tokens("pattern", _WHOLE_TOKEN_PATTERN)).alias("token"),
    )
    matched_tokens = skew_join(
        address_tokens, rule_tokens.select("token").distinct(), ["token"], "left_semi"
    )
    sort_key = F.struct(
        F.col("token") == _WILDCARD_TOKEN,
        F.zeroifnull("count"),
        -F.length("token"),
        "token",
    )
    return (
        skew_join(rule_tokens, matched_tokens.groupBy("token").count(), ["token"])
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each input ``row`` as a struct, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` has a ``url`` column, and ``rules`` follows ``RULE_SCHEMA``. The host runs from the
    first ``://`` to ``/``, ``?``, ``#`` or the end, and the path from there to ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``. Priority ties go to blocking rules, then
    to the name that sorts last. Without a match the rule is null and the verdict is ``default``.

    Duplicate rows are preserved, empty input gives empty output, and an empty or null pattern
    matches nothing. Columns used downstream pass through a single join on the address.
    """
    host = ascii_lower(_url_part("url", 1))
    parsed = pages.select(
        row_struct(),
        host.alias("host"),
        _url_part("url", 3).alias("path"),
        F.concat(host, _url_part("url", 2)).alias("address"),
    )
    address_tokens = parsed.select(
        "address", F.explode(_extract_tokens("address", _TOKEN_PATTERN)).alias("token")
    )
    precedence = F.struct("priority", F.col("verdict") == BLOCK, "rule", "verdict")
    decisions = (
        skew_join(
            address_tokens,
            materialize(index_rules(rules, address_tokens)),
            ["token"],
            "inner",
        )
        .where(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return skew_join(parsed, decisions, ["address"]).select(
        "row", "host", "path", "winner.rule", verdict
    )

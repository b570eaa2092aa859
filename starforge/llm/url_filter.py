"""URL filtering with allow and block rules, using only built-in Spark functions.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least
frequent among the URLs. Joining on tokens yields a few candidate rules per URL, and only their
regular expressions are evaluated, so the cost doesn't grow with the number of rules.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.corpus import materialize_and_cleanup
from starforge.operators.joins import prepare_skew_join

ALLOW, BLOCK = "allow", "block"
# Catch-all token added to every URL. Used as the index key for rules with no literal token.
_ANY_URL = "*"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
_WHOLE_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a small list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each row's `page_id`, URL `host` and `path`, matching `rule` and `verdict`.

    A rule has a `verdict`, a `host` and a `path`. It matches that host and its subdomains when its
    path is a prefix of the URL's. In both patterns, `*` is a wildcard, and an empty or null pattern
    matches everything. The longest matching rule takes precedence, with ties going to block rules.
    If no rule matches, `rule` is null and the verdict is `default`. Rules with a null verdict are
    ignored.

    Host matching is ASCII case-insensitive; path matching is case-sensitive. A URL that is null or
    lacks `://` has an empty host and path. Duplicate rows and rows with a null id are evaluated
    like any other.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    tokens = parsed_urls.select(
        "host", "path", _explode_tokens(F.col("host"), F.col("path"), _TOKEN_PATTERN)
    )
    priority = F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    best_matches = (
        tokens.join(materialize_and_cleanup(index_rules(rules, tokens)), "token")
        .filter(F.regexp_instr(F.concat("host", "path"), F.col("expression")) > 0)
        .groupBy("host", "path")
        .agg(F.max(priority).alias("winner"))
    )
    urls_with_rules = parsed_urls.join(
        prepare_skew_join(best_matches, ["host", "path"]), ["host", "path"], "left"
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return urls_with_rules.select("page_id", "host", "path", "winner.rule", verdict)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct `rule` with its `verdict`, regex `expression` and rarest `token`."""
    host = _lower_ascii(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    host_pattern = F.when(host == "", "*").otherwise(host)
    expression = F.format_string(
        r"(?s)^(?:[^/]*\.)?%s(?=/|\z)%s",
        _as_regex(host_pattern, "[^/]*"),
        _as_regex(path, ".*"),
    )
    # Paths match by prefix, so a trailing token may be only part of a longer token in the URL.
    rule_tokens = rules.filter(F.col("verdict").isNotNull()).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        expression.alias("expression"),
        _explode_tokens(host, F.concat(path, F.lit("*")), _WHOLE_TOKEN_PATTERN),
    )
    token_counts = (
        url_tokens.join(rule_tokens, "token", "left_semi").groupBy("token").count()
    )
    frequency_key = F.struct(
        F.coalesce("count", F.lit(0)), F.col("token") == _ANY_URL, "token"
    )
    return (
        rule_tokens.join(prepare_skew_join(token_counts, ["token"]), "token", "left")
        .groupBy("rule", "verdict", "expression")
        .agg(F.min_by("token", frequency_key).alias("token"))
    )


def _explode_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Explode into one row per distinct `token`, prefixing path tokens with a slash."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(pattern), 0) for part in (host, path)
    )
    prefixed_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.explode(
        F.array_union(F.array_append(host_tokens, _ANY_URL), prefixed_tokens)
    ).alias("token")


def _as_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

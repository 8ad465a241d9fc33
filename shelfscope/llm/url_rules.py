"""Allow or block URLs using host and path rules, for rule lists of any size.

Reversing a host's labels makes it a prefix of all its subdomains: ``com.example.``
is a prefix of ``com.example.www.``. One range join matches each address to the
rule hosts it falls under, and a second matches its path to those hosts' path
prefixes. Using two joins lets even a host with millions of rules be processed in
parallel instead of being held in a single task.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    when,
)

from shelfscope.functions.columns import ColumnOrName
from shelfscope.llm.prefix_join import prefix_join
from shelfscope.operators.joins import salted_join
from shelfscope.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Safe as a key delimiter because it cannot appear in a URL's host or path.
_SEPARATOR = "?"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` on a DataFrame with ``page_id`` and ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. The longest
    rule takes precedence, with ties broken by longer host and then by ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with ASCII letters lowercased; the path continues up to ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. All rows are preserved, including
    duplicates. A null rule path is treated as empty, rules without a host or verdict
    are ignored, and a verdict other than ``allow`` or ``block`` raises an error.
    Empty input gives empty output. Long URLs are compared without truncation.
    """
    verdicts_df = _with_verdicts(pages, rules, default)
    added_cols = ("host", "path", "rule", "verdict")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return verdicts_df.select(
        *passthrough_cols, "address.host", "address.path", "rule", "verdict"
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows that ``apply_url_rules`` allows, with their original columns."""
    return (
        _with_verdicts(pages, rules, default)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def reverse_host(host: ColumnOrName) -> Column:
    """Reverse the labels of a host and append a trailing dot."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _with_verdicts(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}: {default!r}")
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    address = struct(_lower_ascii(host).alias("host"), path.alias("path")).alias(
        "address"
    )
    address_counts = pages.groupBy(address).agg(count("*").alias("pages"))
    best_rules = materialize(
        _select_best_rules(address_counts, _normalize_rules(rules))
    )
    keyed_pages = pages.select(address, struct("*").alias("row"))
    joined_df = salted_join(
        keyed_pages,
        best_rules,
        "address",
        matches="pages",
        spread_by="row.page_id",
        how="left",
    )
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _select_best_rules(address_counts: DataFrame, rules: DataFrame) -> DataFrame:
    # The first join key includes the path only to spread a hot host across range partitions.
    keyed_by_host = address_counts.withColumn(
        "key", _key(reverse_host("address.host"), "address.path")
    )
    rule_hosts = rules.select(reverse_host("host").alias("key")).distinct()
    # The second includes the address's host to avoid skew: otherwise all home pages under a rule's host share a key.
    path_key = _key(_key("prefix.key", "probe.address.path"), "probe.address.host")
    keyed_by_path = prefix_join(keyed_by_host, rule_hosts).select(
        "probe.address", "probe.pages", path_key.alias("key")
    )
    matched_df = prefix_join(
        keyed_by_path, rules.withColumn("key", _key(reverse_host("host"), "path"))
    )
    rule = concat("prefix.host", "prefix.path")
    best_match = F.max(
        struct(
            length(rule), length("prefix.host"), rule.alias("rule"), "prefix.verdict"
        )
    )
    best_rules = matched_df.groupBy("probe.address", "probe.pages").agg(
        best_match.alias("winner")
    )
    return best_rules.select("address", "pages", "winner.rule", "winner.verdict")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    invalid_verdict_error = raise_error(
        concat(lit(f"A rule's verdict must be {ALLOW} or {BLOCK}: "), "verdict")
    )
    normalized_df = rules.filter(
        (col("host") != "") & col("verdict").isNotNull()
    ).select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict") == BLOCK)
        .otherwise(invalid_verdict_error)
        .alias("blocks"),
    )
    valid_df = normalized_df.filter(~concat("host", "path").contains(_SEPARATOR))
    return valid_df.groupBy("host", "path").agg(
        when(bool_or("blocks"), BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _key(host_key: ColumnOrName, path: str) -> Column:
    return concat(host_key, lit(_SEPARATOR), path)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

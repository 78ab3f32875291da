"""URL filtering with allow and block rules on host and path, using only DataFrame operations.

As in hashed browser blocklists, each URL is expanded into the host-suffix and path-prefix expressions that a
rule could match. These are equi-joined to the rules on a prefix of their SHA-256 digests, and each hit is verified
against the full digest. The cost per URL does not depend on the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.columns import left_join_columns
from tunemill.operators.skew import salted_join
from tunemill.scratch import materialize_measured
from tunemill.sources.tables import single_row_df

VERDICTS = ("allow", "block")
BROADCAST_BYTES = 8 * 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_OVERHEAD_BYTES = 128


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for :func:`apply_url_rules` from a short list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return single_row_df(spark, rules=typed_rules).select(F.inline("rules"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` to rows with a ``page_id`` and a ``url``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest rule takes precedence, then the longer host, then 'block'. If no rule matches, ``rule``
    is null and the verdict is ``default``. Rules are broadcast unless their estimated size exceeds
    ``broadcast_bytes``, in which case a salted shuffle join is used.

    The host is everything between the first '://' and the next '/', '?' or '#', with A-Z lower-cased. A null URL, or
    one without '://', has an empty host and path. Rules without a host or a known verdict are ignored, and a null
    rule path is treated as empty. Each input row produces one output row, including duplicates and rows with a null
    ID; empty input gives empty output. Existing columns with the same names as the added ones are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    page_key = F.struct("page_id", "host", "path")
    prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")

    hashed_rules, rule_stats = materialize_measured(
        _hash_rules(rules),
        depths=F.collect_set("depth"),
        lengths=F.collect_set("length"),
        n_bytes=F.coalesce(
            F.sum(F.octet_length("decision.rule") + _RULE_OVERHEAD_BYTES), F.lit(0)
        ),
    )
    rules_by_prefix = hashed_rules.groupBy(prefix).agg(
        F.collect_list(F.struct("digest", "decision")).alias("listed")
    )
    expressions = _hash_url_expressions(
        parsed_pages.select(page_key.alias("page")),
        rule_stats["depths"],
        rule_stats["lengths"],
    )
    probes = expressions.select("page", "digest", prefix)
    if rule_stats["n_bytes"] <= broadcast_bytes:
        hits = probes.join(F.broadcast(rules_by_prefix), "prefix")
    else:
        hits = salted_join(probes, rules_by_prefix, "prefix")

    verified_decisions = F.filter(
        "listed", lambda rule: rule["digest"] == F.col("digest")
    )["decision"]
    best_matches = hits.groupBy("page").agg(
        F.max(F.array_max(verified_decisions)).alias("decision")
    )
    with_verdict = left_join_columns(
        parsed_pages,
        page_key,
        best_matches.select("page", "decision.rule", "decision.verdict"),
    )
    return with_verdict.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256)).alias("digest")


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's ``digest``, host ``depth``, path ``length`` and a ``decision`` that sorts by precedence."""
    normalized = rules.select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        F.nvl("path", F.lit("")).alias("path"),
    )
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & (
        (F.col("path") == "") | F.col("path").startswith("/")
    )
    rule = F.concat("host", "path")
    decision = F.struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    return (
        normalized.filter(F.col("verdict").isin(*VERDICTS) & is_well_formed)
        .distinct()
        .select(
            _digest(rule),
            F.size(F.split("host", r"\.")).alias("depth"),
            F.length("path").alias("length"),
            decision.alias("decision"),
        )
    )


def _hash_url_expressions(
    pages: DataFrame, depths: Sequence[int], lengths: Sequence[int]
) -> DataFrame:
    """Compute the ``digest`` of each host suffix and path prefix pair, at the depths and lengths used by the rules."""

    def explode_substrings(
        sizes: Sequence[int], function_name: str, *args: Column
    ) -> Column:
        size_array = F.lit(sorted(sizes)).cast("array<int>")
        return F.explode(
            F.array_distinct(
                F.transform(
                    size_array, lambda n: F.call_function(function_name, *args, n)
                )
            )
        )

    return (
        pages.withColumn(
            "host",
            explode_substrings(
                [-depth for depth in depths],
                "substring_index",
                F.col("page.host"),
                F.lit("."),
            ),
        )
        .withColumn("path", explode_substrings(lengths, "left", F.col("page.path")))
        .select("page", _digest(F.concat("host", "path")))
    )

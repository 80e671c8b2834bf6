"""Apply URL allow and block rules with a sort-merge range join, using only DataFrame functions.

With its labels reversed, a host has each parent domain as a prefix, and keys that share a prefix
form an interval in sort order. These intervals are either nested or disjoint, so URLs can be sorted
together with the rules' interval endpoints and matched in one sweep with a stack of open intervals.

The first sweep matches hosts to rule domains, and the second matches paths to those domains' path
prefixes. Both sides may be large: the rules are neither broadcast nor collected.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    split,
    struct,
    when,
)

from closebook.llm.corpus import (
    ascii_lower,
    store,
    materialize_with_metrics,
    valid_utf8_text,
)
from closebook.operators.rows import union_by_name
from closebook.operators.scan import max_of, with_window_aggregates, sum_of

ALLOW, BLOCK = "allow", "block"

# Sweep event types, in their sort order for equal keys.
_PUSH, _PROBE, _POP = 0, 1, 2
# Sentinel bytes that never occur in UTF-8. The first ends a host key; the second sorts after all keys.
_END_OF_HOST, _BEYOND = b"\xfe", b"\xff"


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains with the path prefix `path`."""

    verdict: str
    host: str
    path: str


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small list of rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best matching `rule` and `verdict`.

    The host runs from the first "://" to the next "/", "?" or "#", with ASCII letters lowercased.
    The path follows it up to "?" or "#". Both are empty if `url` is null or has no "://".

    `rules` has the columns `verdict`, `host` and `path`. The match with the longest host plus path
    takes precedence, with ties going to the longer host and then to block rules. A rule with a null
    path matches every path, and one without a host or verdict is ignored. Pages that match no rule
    get the verdict `default`.
    """
    host, path = (
        regexp_extract(valid_utf8_text("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    urls = store(
        pages.select(
            monotonically_increasing_id().alias("serial"),
            col("page_id").cast("long").alias("page_id"),
            ascii_lower(host).alias("host"),
            path.alias("path"),
        )
    )
    rules = _normalise_rules(rules)

    domain_matches = _join_matching_prefixes(
        urls.select("serial", "path", _host_key("host").alias("key")),
        rules.select(
            col("domain").alias("key"), col("domain").alias("value")
        ).distinct(),
    )
    rule_matches = _join_matching_prefixes(
        store(domain_matches.select("serial", _path_key("value", "path").alias("key"))),
        rules.select(
            _path_key("domain", "path").alias("key"), col("ruling").alias("value")
        ),
    )
    best_matches = rule_matches.groupBy("serial").agg(F.max("value").alias("ruling"))
    return urls.join(best_matches, "serial", "left").select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", lit(default)).alias("verdict"),
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by `domain` key and `path`, with a `ruling` struct that sorts by precedence."""
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        "verdict",
        ascii_lower(valid_utf8_text("host")).alias("host"),
        valid_utf8_text("path").alias("path"),
    )
    rule = concat("host", "path")
    ranked_rule = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule.alias("rule"),
    )
    grouped_rules = valid_rules.groupBy(_host_key("host").alias("domain"), "path")
    return store(grouped_rules.agg(F.max(ranked_rule).alias("ruling")))


def _host_key(host_col: str) -> Column:
    labels = reverse(split(host_col, r"\."))
    return concat(array_join(labels, "."), lit(".")).cast("binary")


def _path_key(host_key_col: str, path_col: str) -> Column:
    return concat(host_key_col, lit(_END_OF_HOST), col(path_col).cast("binary"))


def _join_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each probe row (`key`, `serial`, ...) to the `value` of every prefix matching its key.

    An interval's stack level is the number of preceding pushes minus pops. At a probe, each level
    holds the value from the latest event at that level. The sweep is partitioned and stack state is
    carried across partitions, so even the probes of a single hot key can be split.
    """
    upper_bounds = prefixes.select(concat("key", lit(_BEYOND)).alias("key"))
    endpoints = union_by_name(
        [
            prefixes.withColumn("step", lit(_PUSH)),
            upper_bounds.withColumn("step", lit(_POP)),
        ]
    )
    is_push = col("step") == _PUSH
    heights = with_window_aggregates(
        endpoints, [], ["key", "step"], height=sum_of(when(is_push, 1).otherwise(-1))
    )
    stack_events, metrics = materialize_with_metrics(
        heights.withColumn("level", col("height") - is_push.cast("int")),
        top=F.max("level"),
    )

    latest_by_level = {
        f"slot_{level}": max_of(when(col("level") == level, struct("key", "value")))
        for level in range(metrics["top"] + 1)
    }
    events = union_by_name(
        [stack_events.drop("height"), probes.withColumn("step", lit(_PROBE))]
    )
    stack_states = with_window_aggregates(
        events, [], ["key", "step", "serial"], **latest_by_level
    )
    active_values = array_compact(array(*(f"{slot}.value" for slot in latest_by_level)))
    return stack_states.filter(col("step") == _PROBE).select(
        *probes.columns, explode(active_values).alias("value")
    )

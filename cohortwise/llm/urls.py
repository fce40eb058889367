"""URL allowlists and blocklists, applied with a sort-merge range join built from native DataFrame operations.

Reversing a host's labels (``blog.example.net`` becomes ``net.example.blog.``) makes a domain a prefix of all
its subdomains. Keys that share a prefix form an interval in sort order, and these intervals nest. A sweep over
the sorted interval endpoints and URLs therefore finds every matching rule, for lists of any size. The first
sweep matches each URL to its listed domains, and the second matches the listed paths under those domains.
"""

import itertools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.frames import left_join_results, column
from cohortwise.llm.sorting import running_sums
from cohortwise.llm.steps import CheckpointManager

ALLOW, BLOCK = "allow", "block"

# Bits per long used for the stack bitmask. The rest are headroom for summing billions of events in any order.
STACK_BITS = 30


def classify_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from there to the next ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. A rule's name is its host plus path, such as
    ``example.net/en/``, and the longest name takes precedence. Ties go to the longer host, then to ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A rule with a null path matches every
    path; rules without a host or a valid verdict are ignored. All rows are preserved, including duplicates, as
    are all columns not overwritten by an output column. Empty input produces empty output.
    """
    url_col = F.coalesce(column(url).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url_col, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": _lowercase_host(host), "path": path})
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    rules = rules.select(
        _reverse_host_labels(_lowercase_host(F.col("host"))).alias("domain"),
        "path",
        "verdict",
    ).fillna({"path": ""})
    domain_prefixes = rules.select(
        F.concat("domain", F.lit(".")).alias("key"), F.lit("").alias("tag")
    )
    path_prefixes = rules.select(
        F.concat("domain", F.lit(".#"), "path").alias("key"),
        F.col("verdict").alias("tag"),
    )

    with CheckpointManager(pages.sparkSession) as checkpoints:
        targets = (
            pages.select("host", "path")
            .distinct()
            .select(F.struct("host", "path").alias("target"))
        )
        targets = targets.withColumn(
            "key", F.concat(_reverse_host_labels(F.col("target.host")), F.lit("."))
        )
        domain_matches = prefix_join(checkpoints, targets, domain_prefixes)
        # "#" is a safe delimiter because it cannot appear in a host or a path.
        domain_matches = domain_matches.select(
            "target", F.concat("prefix", F.lit("#"), "target.path").alias("key")
        )
        rule_matches = prefix_join(checkpoints, domain_matches, path_prefixes)

        domain, rule_path = (
            F.regexp_extract("prefix", r"([^#]*)\.#([^#]*)", group) for group in (1, 2)
        )
        precedence = F.struct(
            F.length("prefix"), F.length(domain), F.col("tag") == BLOCK
        )
        decision = F.struct(
            F.concat(_reverse_host_labels(domain), rule_path).alias("rule"),
            F.col("tag").alias("verdict"),
        )
        best_matches = (
            rule_matches.groupBy("target")
            .agg(F.max_by(decision, precedence).alias("best"))
            .select("target", "best.*")
        )
        return left_join_results(
            pages, F.struct("host", "path"), checkpoints.keep(best_matches), "target"
        ).fillna({"verdict": default})


def prefix_join(
    checkpoints: CheckpointManager, targets: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Join targets ``(target, key)`` to all matching prefixes ``(key, tag)``, returning ``(target, prefix, tag)``.

    The sweep pushes a prefix at the start of its interval and pops it at the end. All stack entries are prefixes
    of the current key, so they differ in length or tag. The stack is therefore a bitmask with one bit per
    (length, tag) pair, and pushes and pops reduce to a running sum. ``tag`` should have low cardinality.
    """
    prefixes = prefixes.distinct().withColumn(
        "slot", F.struct(F.length("key").alias("length"), "tag")
    )
    slots = sorted(
        row.slot for row in prefixes.select("slot").distinct().collect()
    ) or [(0, "")]
    slots = [
        F.struct(F.lit(length).alias("length"), F.lit(tag).alias("tag"))
        for length, tag in slots
    ]
    stack_slots = {
        f"stack_{i}": F.array(*batch)
        for i, batch in enumerate(itertools.batched(slots, STACK_BITS))
    }

    def build_endpoint_events(position: Column, sign: int) -> DataFrame:
        slot_indices = {
            name: F.array_position(slot_array, F.col("slot"))
            for name, slot_array in stack_slots.items()
        }
        bit_deltas = [
            (sign * F.floor(F.pow(2, index - 1))).alias(name)
            for name, index in slot_indices.items()
        ]
        return prefixes.select(position.alias("position"), *bit_deltas)

    # 0xFF never occurs in UTF-8, so appending it gives the interval's upper bound.
    position = F.col("key").cast("binary")
    events = build_endpoint_events(position, 1).union(
        build_endpoint_events(F.concat(position, F.lit(b"\xff")), -1)
    )
    events = events.unionByName(
        targets.select(position.alias("position"), "target"), allowMissingColumns=True
    )
    # Sorting by target spreads a skewed host across range partitions. Endpoints have a null target, so sort first.
    scanned = running_sums(
        checkpoints,
        events.fillna(0, list(stack_slots)),
        ["position", "target"],
        list(stack_slots),
    )
    scanned = scanned.filter(F.col("target").isNotNull())

    def get_active_slots(name: str) -> Column:
        return F.filter(stack_slots[name], lambda _, index: F.bit_get(name, index) == 1)

    matches = scanned.select(
        "target", "position", F.inline(F.concat(*map(get_active_slots, stack_slots)))
    )
    return matches.select(
        "target",
        F.left(F.col("position").cast("string"), "length").alias("prefix"),
        "tag",
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host_labels(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")

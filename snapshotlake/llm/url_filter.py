"""Allow or block web pages using URL rules and trust propagation over the host link graph.

Trust is personalized PageRank seeded from trusted hosts (Gyongyi et al., 2004). Distrust is seeded
from blocked hosts and propagates over the reversed graph, because a host controls its outbound
links but not its inbound ones. The implementation uses only DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    some,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from snapshotlake.llm.tables import Materializer, unpack_rows, pack_row, work_tables
from snapshotlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate adult content, gambling, pill sales, piracy, spam or advertising.
BLOCKED_WORDS = (
    *("adult", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("warez", "spam", "ads"),
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ANCHOR_TAG_PATTERN = r"(?i)<a\s[^<>]*"
_HREF_HOST_PATTERN = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*+=\s*+["']?[\w ]*\b(?:nofollow|sponsored|ugc)\b"""

# A host can appear in both the trust and distrust walks; ``trusted`` distinguishes them.
_WALK_KEYS = ["trusted", "host"]
_NEIGHBORS_PER_ROW = 256


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/news/``."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation, and the threshold for blocking a host.

    Every seed starts with a score of 1, so scores are comparable across graph sizes. A host
    propagates ``damping`` times the score it received, split evenly among its links. Iteration
    stops when the residual score could not add ``tolerance`` to any host. It also stops once
    ``damping ** iterations`` and every score's relative growth per iteration are below
    ``tolerance``, so a hub with millions of links needs no more iterations than a small one. A host
    is blocked if its distrust is at least ``min_distrust`` and at least its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.25

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "the walk only ends with damping below 1 and a positive tolerance"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to (url, html).

    The longest matching rule sets the verdict, with ties going to the first listed. Unmatched pages
    inherit their host's verdict. A host is a blocked seed, and stays blocked, if its name has one
    of ``blocked_words`` or rules block most of its pages. It is a trusted seed if they allow most.
    A URL that is null or has no ``://`` gets an empty host and path, and is blocked. A null
    ``html`` yields no links, and a host that is unreachable from any seed is allowed.
    """
    parsed_pages = pages.select(
        pack_row(),
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    ).withColumn("rule", _match_longest_rule(rules))
    with work_tables(pages.sparkSession) as checkpoint:
        seeds = checkpoint(_select_seed_hosts(parsed_pages, blocked_words))
        links = extract_host_links(parsed_pages.select("host", "row.html"))
        hosts = materialize(propagate_trust(links, seeds, config, checkpoint))

    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    is_distrusted = distrust >= greatest(trust, lit(config.min_distrust))
    is_blocked = is_distrusted | col("blocked_seed") | (col("host") == "")
    verdict = coalesce("rule.verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    added = struct(
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
    # Nothing downstream needs this join's partitioning, so Spark can split a skewed host's pages.
    return unpack_rows(
        parsed_pages.join(hosts, "host", "left").select("row", added.alias("added"))
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host links (source, target) from (host, html) rows.

    Links marked ``nofollow``, ``sponsored`` or ``ugc`` are not endorsements and are excluded.
    """
    anchors = pages.where((col("host") != "") & col("html").contains("//")).select(
        "host",
        explode(regexp_extract_all("html", lit(_ANCHOR_TAG_PATTERN), 0)).alias("tag"),
    )
    links = anchors.where(~col("tag").rlike(_NOFOLLOW_PATTERN)).select(
        col("host").alias("source"),
        _ascii_lower(regexp_extract("tag", _HREF_HOST_PATTERN, 1)).alias("target"),
    )
    return links.where("target <> '' AND target <> source").distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    config: PropagationConfig,
    checkpoint: Materializer = materialize,
) -> DataFrame:
    """Compute each host's ``trust``, ``distrust`` and ``blocked_seed`` from (host, trusted) seeds.

    Both walks run together. Each iteration materializes every host's score and latest increment.
    """
    adjacency = _build_adjacency_lists(links, checkpoint)
    state = seeds.selectExpr(
        *_WALK_KEYS, "1D AS received", "1D AS score", "true AS seed"
    )
    iterations = 0
    while not _has_converged(state, iterations, config):
        state = checkpoint(_step(state, adjacency, config.damping))
        iterations += 1
    return state.groupBy("host").agg(
        expr("round(sum(IF(trusted, score, 0)), 9) AS trust"),
        expr("round(sum(IF(trusted, 0, score)), 9) AS distrust"),
        expr("some(seed AND NOT trusted) AS blocked_seed"),
    )


def _has_converged(
    state: DataFrame, iterations: int, config: PropagationConfig
) -> bool:
    """Check for convergence. Small residuals count too, since many can accumulate on one host."""
    damping = config.damping
    tolerance = config.tolerance
    residual, is_growing = state.agg(
        zeroifnull(F.sum("received")), some(col("received") >= tolerance * col("score"))
    ).first()
    within_tolerance = residual * damping / (1 - damping) < tolerance
    return within_tolerance or (damping**iterations < tolerance and not is_growing)


def _build_adjacency_lists(links: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return ``degree`` and ``neighbors`` per walk and host, splitting long lists across rows."""
    edge_expr = "stack(2, true, source, target, false, target, source) AS (trusted, host, neighbor)"
    edges = checkpoint(links.selectExpr(edge_expr))
    degrees = checkpoint(edges.groupBy(*_WALK_KEYS).agg(count("*").alias("degree")))
    bucket = pmod(xxhash64("neighbor"), ceil(col("degree") / _NEIGHBORS_PER_ROW))
    grouped = edges.join(degrees, _WALK_KEYS).groupBy(
        *_WALK_KEYS, "degree", bucket.alias("part")
    )
    return checkpoint(
        grouped.agg(collect_list("neighbor").alias("neighbors")).drop("part")
    )


def _step(state: DataFrame, adjacency: DataFrame, damping: float) -> DataFrame:
    """Propagate each host's latest score increment to its neighbors and update their scores."""
    contribution = col("received") * damping / col("degree")
    messages = adjacency.join(state.where("received > 0"), _WALK_KEYS).select(
        "trusted",
        explode("neighbors").alias("host"),
        contribution.alias("received"),
        contribution.alias("score"),
        lit(False).alias("seed"),
    )
    return (
        messages.unionByName(state.withColumn("received", lit(0.0)))
        .groupBy(*_WALK_KEYS)
        .agg(
            F.sum("received").alias("received"),
            F.sum("score").alias("score"),
            some("seed").alias("seed"),
        )
    )


def _select_seed_hosts(
    parsed_pages: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("rule.verdict") == verdict) > count("*")

    words = lit(list(blocked_words)).cast("array<string>")
    is_blocked = has_majority(BLOCK) | arrays_overlap(split("host", "[^a-z]+"), words)
    is_trusted = when(is_blocked, False).when(has_majority(ALLOW), True)
    return (
        parsed_pages.groupBy("host")
        .agg(is_trusted.alias("trusted"))
        .where("trusted IS NOT NULL")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)


def _ascii_lower(text_col: Column) -> Column:
    return translate(text_col, ascii_uppercase, ascii_lowercase)

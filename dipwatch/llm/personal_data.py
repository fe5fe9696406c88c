"""Detect personal data (PII) by bootstrapping from seeds, based on Snowball (Agichtein and Gravano, 2000).

An *instance* is a string that looks like an identifier, and a *pattern* is the one or two tokens directly before or
after it. Seeds are instances of a known kind. Confidence propagates iteratively through the bipartite graph of patterns
and instances: a pattern is scored by how consistently it matches known instances of one kind, and an instance by the
trusted patterns that match it. For example, "call me on" is learned from ``+44 20 7946 0000`` and then matches a number
without a country code, which in turn can yield "my mobile". No Python UDFs run, and the graph stays on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.llm import identifiers
from dipwatch.llm.corpus import pack_rows, row_key
from dipwatch.llm.expressions import with_columns_evaluated_once, extract_matches
from dipwatch.operators.skew import (
    skew_aware_join,
    broadcast_if_small,
    is_broadcastable,
)
from dipwatch.sources.scratch import materialize, scratch_scope

# Instances are codes that mix letters with digits or an @, and numbers of seven or more digits.
_CODE_PATTERN = r"(?=[A-Za-z._%+-]*+[0-9@])(?=[0-9._%+@-]*+[A-Za-z])[A-Za-z0-9]++(?:[._%+@-]++[A-Za-z0-9]++)*+"
_NUMBER_PATTERN = r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+"
_INSTANCE_PATTERN = rf"(?<![\p{{L}}0-9._%+@-])(?:{_CODE_PATTERN}|{_NUMBER_PATTERN})"
_MIN_LENGTH = 6

# Pattern tokens are words or symbols that introduce a value, taken from within _CONTEXT_CHARS of an instance.
_TOKEN_PATTERN = r"\p{L}+|[=:#]"
_CONTEXT_CHARS = 80

# "secret" seeds are recognized by a well-known access key prefix or by assignment to a name such as "password".
_ACCESS_KEY_PATTERN = r"\A(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})\z"
_ASSIGNMENT_PATTERN = (
    r"(?i)(?:password|passwd|secret|token|api[_-]?key)\W?\s*[=:]\s*\W?\z"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting patterns during bootstrapping.

    A pattern's confidence is its precision times its specificity. *Precision* is the fraction of its instances that
    are of one kind, with unknown instances weighted by ``unknown_weight``. *Specificity* is the fraction of its
    phrase's occurrences in the corpus that are adjacent to an instance, which excludes stop words such as "the".
    A pattern needs ``min_support`` known instances and ``min_confidence``. Propagation runs up to ``passes`` times.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.1
    passes: int = 3


def _extract_mentions(text: Column) -> Column:
    def truncate_context(match: Column) -> Column:
        truncated = match.withField(
            "before", F.right(match["before"], F.lit(_CONTEXT_CHARS))
        )
        return truncated.withField(
            "after", F.left(match["after"], F.lit(_CONTEXT_CHARS))
        )

    matches = F.filter(
        identifiers.locate_matches(text, _INSTANCE_PATTERN),
        lambda match: F.length(match["value"]) >= _MIN_LENGTH,
    )
    return F.when(
        identifiers.may_contain_identifier(text), F.transform(matches, truncate_context)
    )


def _tokenize(column: str) -> Column:
    return extract_matches(F.lower(column), _TOKEN_PATTERN)


def _bigram(first: Column, second: Column) -> Column:
    return F.concat(first, F.lit(" "), second)


def _build_seeds(mentions: DataFrame, user_seeds: DataFrame | None) -> DataFrame:
    """Return the instances of known kind. A user-supplied kind overrides one inferred from a format or assignment."""
    value = F.col("value")
    is_secret = value.rlike(_ACCESS_KEY_PATTERN) | F.col("before").rlike(
        _ASSIGNMENT_PATTERN
    )
    kind = F.coalesce(identifiers.kind_by_format(value), F.when(is_secret, "secret"))
    seeds = mentions.select(value, kind.alias("kind"), F.lit(1).alias("rank"))
    if user_seeds is not None:
        seeds = seeds.unionByName(
            user_seeds.select("value", "kind", F.lit(0).alias("rank"))
        )
    kinds = (
        seeds.dropna()
        .groupBy("value")
        .agg(F.min(F.struct("rank", "kind"))["kind"].alias("kind"))
    )
    return kinds.withColumn("confidence", F.lit(1.0))


def _filter_by_specificity(
    docs: DataFrame, patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Add each pattern's ``specificity`` and drop those whose phrase is too common to reach ``min_confidence``."""
    tokens = with_columns_evaluated_once(
        docs.select("text"), tokens=_tokenize("text")
    ).select("tokens", F.posexplode("tokens"))
    ngrams = F.array("col", _bigram(F.col("col"), F.get("tokens", F.col("pos") + 1)))
    phrases = tokens.select(F.explode(ngrams).alias("phrase"))
    if is_broadcastable(pattern_phrases := patterns.select("phrase")):
        phrases = phrases.join(F.broadcast(pattern_phrases), "phrase", "left_semi")
    pattern_counts = patterns.join(phrases.groupBy("phrase").count(), "phrase")
    scored = pattern_counts.withColumn(
        "specificity", F.least(F.col("mentions") / F.col("count"), F.lit(1.0))
    )
    return materialize(
        scored.filter(F.col("specificity") >= config.min_confidence).drop("count"),
        "patterns",
    )


def _build_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build the edges between instances and patterns that could meet the thresholds, with per-pattern statistics."""
    contexts = with_columns_evaluated_once(
        mentions, left=F.reverse(_tokenize("before")), right=_tokenize("after")
    )
    left, right = ([F.get(side, i) for i in (0, 1)] for side in ("left", "right"))
    phrases = [
        ("before", left[0]),
        ("before", _bigram(left[1], left[0])),
        ("after", right[0]),
        ("after", _bigram(*right)),
    ]
    patterns = F.array(
        *(
            F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))
            for side, phrase in phrases
        )
    )
    edges = contexts.select("value", F.explode(patterns).alias("pattern")).filter(
        F.col("pattern.phrase").isNotNull()
    )
    edges = materialize(edges.groupBy("pattern", "value").count(), "edges")

    pattern_stats = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("count").alias("mentions")
    )
    frequent = pattern_stats.filter(
        F.col("instances") >= config.min_support
    ).withColumn("phrase", F.col("pattern.phrase"))
    # A first pass over texts that may contain an instance prunes nearly all phrases, leaving few to count corpus-wide.
    candidate_docs = docs.filter(identifiers.may_contain_identifier(F.col("text")))
    specific = _filter_by_specificity(
        docs,
        _filter_by_specificity(
            candidate_docs, materialize(frequent, "frequent-patterns"), config
        ),
        config,
    )
    return materialize(
        skew_aware_join(
            edges.drop("count"), specific.drop("phrase", "mentions"), "pattern"
        ),
        "graph",
    )


def _trusted_patterns(
    graph: DataFrame, instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    grouped = skew_aware_join(graph, instances, "value").groupBy(
        "pattern", "instances", "specificity", "kind"
    )
    # Decimal sums are order-independent, so the result does not depend on partitioning.
    confidence_sum = F.sum(F.col("confidence").cast("decimal(7, 6)")).cast("double")
    kind_stats = grouped.agg(
        F.count("*").alias("support"), confidence_sum.alias("mass")
    )
    n_labelled = F.sum("support").over(Window.partitionBy("pattern"))
    precision = F.col("mass") / (
        n_labelled + config.unknown_weight * (F.col("instances") - n_labelled)
    )
    scored = kind_stats.select(
        "pattern",
        "kind",
        "support",
        (precision * F.col("specificity")).alias("confidence"),
    )
    return scored.filter(
        (F.col("support") >= config.min_support)
        & (F.col("confidence") >= config.min_confidence)
    )


def _trusted_instances(
    graph: DataFrame, patterns: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return the seeds, plus other matched instances with the kind and confidence of their best-scoring pattern."""
    candidates = skew_aware_join(graph, patterns, "pattern").select(
        *seeds.columns, F.lit(False).alias("is_seed")
    )
    candidates = candidates.unionByName(seeds.withColumn("is_seed", F.lit(True)))
    best = candidates.groupBy("value").agg(
        F.max(F.struct("is_seed", "confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


@dataclass(frozen=True)
class Findings:
    """Results of a PII scan: the trusted ``patterns``, the ``instances``, and the ``spans`` for each ``row_key``."""

    patterns: DataFrame
    instances: DataFrame
    spans: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> Findings:
    """Scan all texts for identifiers. ``seeds`` optionally adds examples (``value``, ``kind``) to the built-in ones.

    A document's ``base_spans`` are detected by format alone. Its ``added_spans`` are all other mentions of seeds and
    discovered instances; ties between kinds go to the name that sorts last. Texts are never truncated, and null or
    empty texts yield no spans. A pattern's support counts distinct instances, so duplicates don't increase it.
    A null ``doc_id`` is treated as an ordinary key, seeds containing nulls are skipped, and other columns
    are ignored.
    """
    text = F.col("text")
    with scratch_scope():
        scanned = with_columns_evaluated_once(
            docs.select(row_key(), text),
            base=identifiers.find_format_spans(text),
            found=_extract_mentions(text),
        )
        scanned = scanned.filter((F.size("base") > 0) | (F.size("found") > 0)).drop(
            "text"
        )
        scanned = materialize(scanned.dropDuplicates(["row_key"]), "mentions")
        mentions = scanned.select("row_key", F.inline("found"))
        graph = _build_graph(docs, mentions, config)

        instances = all_seeds = materialize(_build_seeds(mentions, seeds), "seeds")
        instance_count = instances.count()
        for _ in range(max(config.passes, 1)):
            patterns = materialize(
                _trusted_patterns(graph, instances, config),
                "trusted-patterns",
                outlast=True,
            )
            instances = materialize(
                _trusted_instances(graph, patterns, all_seeds),
                "instances",
                outlast=True,
            )
            instance_count, prev_count = instances.count(), instance_count
            if instance_count == prev_count:
                break

        labelled_mentions = skew_aware_join(
            mentions.select("row_key", "start", "end", "value"), instances, "value"
        )
        spans = _merge_spans(
            scanned.select("row_key", F.inline("base")), labelled_mentions
        )
        return Findings(patterns, instances, materialize(spans, "spans", outlast=True))


def _merge_spans(base: DataFrame, labelled_mentions: DataFrame) -> DataFrame:
    """Return each document's base spans and its additional labelled spans as two sorted, deduplicated arrays."""
    all_spans = base.withColumn("is_base", F.lit(True)).union(
        labelled_mentions.select(*base.columns, F.lit(False))
    )
    distinct_spans = all_spans.groupBy(*base.columns).agg(
        F.bool_or("is_base").alias("is_base")
    )

    def collect_spans(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", "end", "kind")))
        )

    is_base = F.col("is_base")
    return distinct_spans.groupBy("row_key").agg(
        collect_spans(is_base).alias("base_spans"),
        collect_spans(~is_base).alias("added_spans"),
    )


def _spans_or_empty(column: str) -> Column:
    return F.coalesce(column, F.array().cast(identifiers.SPANS_TYPE))


def list_spans(docs: DataFrame, findings: Findings) -> DataFrame:
    """Return each row's ``doc_id``, ``base_spans`` and ``added_spans``, with empty arrays if nothing was found."""
    joined = docs.select("doc_id", row_key()).join(findings.spans, "row_key", "left")
    return joined.select(
        "doc_id",
        *(
            _spans_or_empty(column).alias(column)
            for column in ("base_spans", "added_spans")
        ),
    )


def redact(docs: DataFrame, findings: Findings) -> DataFrame:
    """Replace each span in ``text`` with a tag, keeping all columns and updating ``n_chars`` for changed rows."""
    joined = pack_rows(docs).join(broadcast_if_small(findings.spans), "row_key", "left")
    redacted = with_columns_evaluated_once(
        joined,
        text=identifiers.mask_spans(
            F.col("row.text"), F.concat("base_spans", "added_spans")
        ),
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        is_changed = F.col("base_spans").isNotNull()
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return redacted.select(row.alias("row")).select("row.*")

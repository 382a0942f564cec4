"""Detect credentials in text, including multipart credentials whose parts look harmless in isolation.

Strong patterns are high-confidence and always reported. Weak matches, such as a short password, username or host,
are reported only if a complementary part appears nearby in the same scope. Scopes end at blank lines, ``---`` lines
and ``[section]`` headers. The scan uses only built-in Spark functions and outputs offsets, never secret values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.columns import evaluate_once, translate
from dealflow.llm.columns import (
    DOCUMENT_KEY,
    join_null_safe,
    select_keyed_texts,
    restore_passthrough_columns,
    alias_passthrough_columns,
    with_row_hash,
)
from dealflow.llm.tables import read_corpus_table
from dealflow.sources.scratch import materialize

# Maximum number of characters between two parts of the same credential.
MAX_GAP = 200


@dataclass(frozen=True)
class CredentialPattern:
    """A credential detection rule. The regex's only capture group is the value and must end where the match ends.

    The reported span is the full match for a strong pattern, and only the value for a weak pattern.
    """

    name: str
    role: str
    pattern: str
    # A weak match is reported only near another match with one of these roles.
    partners: tuple[str, ...] = ()
    # Matches with a shorter value are dropped, although the regex still consumes their text.
    min_length: int = 1


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_REGEX = r"([A-Za-z0-9.-]++(?::[0-9]{1,5})?)"

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        min_length=12,
    ),
    CredentialPattern("access", "identifier", r"(AKIA[A-Z0-9]{14,})"),
    CredentialPattern("hex", "secret", r"([0-9a-f]{16,})"),
)
WEAK_SECRET_PATTERNS = (
    CredentialPattern(
        "short_password",
        "secret",
        rf"""(?i)(?:password|passwd|pwd|secret){_ASSIGNMENT_REGEX}([^\s"',;&]{{4,}})""",
        partners=("identifier", "endpoint"),
    ),
    CredentialPattern(
        "url_password",
        "secret",
        r"://[^\s/:@]*+:([^\s/@]++)(?=@)",
        partners=("identifier", "endpoint"),
    ),
    CredentialPattern(
        "key_material",
        "secret",
        r"(?<![A-Za-z0-9/+])([A-Za-z0-9/+]{40})(?![A-Za-z0-9/+=])",
        ("identifier",),
    ),
)
WEAK_CONTEXT_PATTERNS = (
    CredentialPattern(
        "account",
        "identifier",
        rf"(?i)(?:user(?:_?name)?|login|uid|(?:client|account|key)_?id){_ASSIGNMENT_REGEX}([A-Za-z0-9_.@-]{{2,}})",
        partners=("secret",),
    ),
    CredentialPattern(
        "url_user",
        "identifier",
        r"://([^\s/:@]++)(?=:[^\s/@]++@)",
        partners=("secret",),
    ),
    CredentialPattern(
        "url_host",
        "endpoint",
        rf"://(?:[^\s/@]*+@)?{_HOST_REGEX}",
        partners=("secret",),
    ),
    CredentialPattern(
        "host",
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}{_HOST_REGEX}(?!://)",
        ("secret",),
    ),
)
_SCOPE_END_PATTERN = CredentialPattern(
    "scope_end", "none", r"(\n[\x20\t]*+(?:---++|\[[^\]\n]{1,80}\])?[\x20\t\r]*+)(?=\n)"
)
_ALL_PATTERNS = (
    *STRONG_PATTERNS,
    *WEAK_SECRET_PATTERNS,
    *WEAK_CONTEXT_PATTERNS,
    _SCOPE_END_PATTERN,
)
_SCOPE_KEY = (*DOCUMENT_KEY, "scope")
_OFFSET_COLUMNS = ("start", "value_start", "end")


def find_credentials(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return one ``(doc_id, row_hash, scope, kind, role, start, value_start, end)`` row per finding.

    Offsets are in code points, with ``end`` exclusive. To redact a finding, replace ``[value_start, end)``.
    Strong matches are always reported. A weak secret requires an identifier or endpoint within ``max_gap``
    characters in the same scope, and a weak identifier or endpoint likewise requires a reported secret. Weak spans
    contained in a strong span are dropped. Null and empty texts have no findings, and rows are deduplicated by id
    and text. Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    if max_gap < 1:
        raise ValueError("max_gap must be at least 1")
    matches_df = materialize(
        _with_offsets_and_scopes(_extract_matches(select_keyed_texts(docs)))
    )
    strong_df, weak_secrets_df, context_df = (
        matches_df.where(_is_kind_in(rules))
        for rules in (STRONG_PATTERNS, WEAK_SECRET_PATTERNS, WEAK_CONTEXT_PATTERNS)
    )
    findings_df = strong_df.union(
        _filter_by_proximity(weak_secrets_df, matches_df, max_gap)
    )
    return findings_df.union(_filter_by_proximity(context_df, findings_df, max_gap))


def with_credential_spans(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Add ``spans``: each row's findings as ``(kind, start, value_start, end)``, sorted by start and then kind.

    All rows are preserved, with an empty array if nothing is found. An existing ``spans`` column is replaced.
    """
    spans = _sort_spans(F.collect_list(F.struct("kind", *_OFFSET_COLUMNS)), "start")
    spans_df = (
        find_credentials(docs, max_gap).groupBy(*DOCUMENT_KEY).agg(spans.alias("spans"))
    )
    joined_df = join_null_safe(
        with_row_hash(alias_passthrough_columns(docs, "doc_id", "text")),
        spans_df,
        DOCUMENT_KEY,
        "left",
    )
    return restore_passthrough_columns(
        joined_df.withColumn("spans", F.coalesce("spans", F.array())), docs, "spans"
    )


def _is_kind_in(rules: tuple[CredentialPattern, ...]) -> Column:
    return F.col("kind").isin([rule.name for rule in rules])


def _sort_spans(spans: Column, offset_field: str) -> Column:
    """Sort spans by ``offset_field``, breaking ties by the order of their kinds in ``_ALL_PATTERNS``."""
    kind_order = F.lit([rule.name for rule in _ALL_PATTERNS])

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span[offset_field],
            F.array_position(kind_order, span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _extract_matches(texts_df: DataFrame) -> DataFrame:
    """Return one row per match: its length, value length, and end offset relative to the previous match's end.

    Texts with no strong or weak secret match are not scanned for the remaining patterns.
    """

    def extract_values(rule: CredentialPattern) -> Column:
        return F.regexp_extract_all("text", F.lit(rule.pattern), 1)

    def compute_match_lengths(rule: CredentialPattern, values: Column) -> Column:
        matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        gaps = F.split("text", rule.pattern)
        return F.transform(
            F.arrays_zip(
                values.alias("value"), matches.alias("match"), gaps.alias("gap")
            ),
            lambda entry, ordinal: F.struct(
                F.lit(rule.name).alias("kind"),
                ordinal.alias("ordinal"),
                F.length(entry["match"]).alias("length"),
                F.length(entry["value"]).alias("value_length"),
                (F.length(entry["gap"]) + F.length(entry["match"])).alias("advance"),
            ),
        )

    prefilter_rules = (*STRONG_PATTERNS, *WEAK_SECRET_PATTERNS)
    scanned_df = texts_df.withColumn(
        "values", evaluate_once(F.array(*map(extract_values, prefilter_rules)))
    )
    candidates_df = scanned_df.where(F.size(F.flatten("values")) > 0)
    matches = F.concat(
        *(
            F.when(
                F.size(F.col("values")[index]) > 0,
                compute_match_lengths(rule, F.col("values")[index]),
            ).otherwise(F.array())
            for index, rule in enumerate(prefilter_rules)
        ),
        *(
            compute_match_lengths(rule, extract_values(rule))
            for rule in (*WEAK_CONTEXT_PATTERNS, _SCOPE_END_PATTERN)
        ),
    )
    # The text after a pattern's last match produces an extra entry with a null match, so filter it out.
    return (
        candidates_df.select(*DOCUMENT_KEY, F.inline(matches))
        .where(F.col("length").isNotNull())
        .distinct()
    )


def _with_offsets_and_scopes(matches_df: DataFrame) -> DataFrame:
    """Convert match lengths to offsets and assign scope numbers within each document."""
    end = F.sum("advance").over(
        Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("ordinal")
    )
    value_length = F.col("value_length")
    span_length = F.when(_is_kind_in(STRONG_PATTERNS), F.col("length")).otherwise(
        value_length
    )
    offsets = dict(
        zip(_OFFSET_COLUMNS, (end - span_length, end - value_length, end), strict=True)
    )
    offsets_df = matches_df.repartition(*DOCUMENT_KEY).withColumns(offsets)
    valid_df = offsets_df.where(
        value_length
        >= translate("kind", {rule.name: rule.min_length for rule in _ALL_PATTERNS})
    )

    running_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    scoped_df = valid_df.withColumns(
        {
            "scope": F.count_if(_is_kind_in((_SCOPE_END_PATTERN,))).over(
                running_window
            ),
            "strong_until": F.max(
                F.when(_is_kind_in(STRONG_PATTERNS), F.col("end")).otherwise(0)
            ).over(running_window),
            "role": translate("kind", {rule.name: rule.role for rule in _ALL_PATTERNS}),
        }
    )
    is_uncontained_weak_match = _is_kind_in(
        (*WEAK_SECRET_PATTERNS, *WEAK_CONTEXT_PATTERNS)
    ) & (F.col("end") > F.col("strong_until"))
    return scoped_df.where(
        _is_kind_in(STRONG_PATTERNS) | is_uncontained_weak_match
    ).select(*_SCOPE_KEY, "kind", "role", *_OFFSET_COLUMNS)


def _filter_by_proximity(
    candidates_df: DataFrame, partners_df: DataFrame, max_gap: int
) -> DataFrame:
    """Keep candidates with a boundary within ``max_gap`` of a ``partners_df`` span boundary with a partner role.

    This binned range join avoids pairwise comparison of matches. Boundaries go into bins of width ``max_gap``, where
    their search ranges merge into one interval per role. A candidate boundary joins at most three intervals per role.
    """

    def bin_boundaries(spans_df: DataFrame) -> DataFrame:
        boundaries_df = spans_df.withColumn("point", F.explode(F.array("start", "end")))
        return boundaries_df.withColumn("bin", F.floor(F.col("point") / max_gap))

    join_keys = (*_SCOPE_KEY, "partner", "bin")
    grouped = bin_boundaries(partners_df.withColumnRenamed("role", "partner")).groupBy(
        *join_keys
    )
    intervals_df = grouped.agg(
        (F.min("point") - max_gap).alias("low"),
        (F.max("point") + max_gap).alias("high"),
    )
    intervals_df = intervals_df.withColumn(
        "bin", F.explode(F.sequence(F.col("bin") - 1, F.col("bin") + 1))
    )

    partner_roles = translate(
        "kind",
        {
            rule.name: F.lit(list(rule.partners))
            for rule in _ALL_PATTERNS
            if rule.partners
        },
    )
    probe_df = bin_boundaries(
        candidates_df.withColumn("partner", F.explode(partner_roles))
    )
    matched_df = join_null_safe(probe_df, intervals_df, join_keys).where(
        F.col("point").between(F.col("low"), F.col("high"))
    )
    return matched_df.select(*candidates_df.columns).distinct()


def query_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per document, strong finding counts by kind, a digest of those findings, and all spans as strings."""

    def filter_spans(*rules: CredentialPattern) -> Column:
        return F.filter(
            "spans", lambda span: span["kind"].isin([rule.name for rule in rules])
        )

    def serialize_spans(spans: Column, start_field: str) -> Column:
        span_strings = F.transform(
            _sort_spans(spans, start_field),
            lambda span: F.concat_ws(":", span.kind, span[start_field], span.end),
        )
        return F.concat_ws(",", span_strings)

    return with_credential_spans(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(rule)).cast("bigint").alias(f"n_{rule.name}")
            for rule in STRONG_PATTERNS
        ),
        F.sha2(serialize_spans(filter_spans(*STRONG_PATTERNS), "start"), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans"), "start").alias("spans"),
        serialize_spans(F.col("spans"), "value_start").alias("value_spans"),
    )

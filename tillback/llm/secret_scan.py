"""Secret scanning that uses owner and repository counts to identify likely live credentials.

A key from a tutorial appears under many unrelated owners, whereas a leaked key appears under a
single owner, even if it is copied to many repositories. Candidates are therefore hashed, and their
distinct repositories and owners are counted across the corpus. Everything runs as built-in Spark
expressions, and raw texts and credentials are never shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillback.operators.relational import lookup_join
from tillback.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose capture ``group`` is a credential if it has at least ``min_length`` characters.

    The span covers the whole match. Spans from a ``base`` detector are reported regardless of
    ownership.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    base: bool = False


# Base detectors first, followed by the published credential formats of common providers.
DETECTORS = (
    Detector(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        base=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}", base=True),
    Detector("hex", "[0-9a-f]{16,}", base=True),
    Detector(
        "provider",
        r"(?<![\w-])(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|hf_|npm_)"
        r"[\w-]{20,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer\x20+([\w+/.=~-]{20,})", group=1),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]{8,}+)@", group=1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,}+)"
        "-----END [A-Z ]*PRIVATE KEY-----",
        group=1,
    ),
)

# Common placeholder values used in place of a real credential.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx|123456|[<{]"


@dataclass(frozen=True)
class OwnershipRules:
    """Thresholds for classifying a candidate as a widely copied example or a live credential.

    A candidate is an example if it has at least ``example_owners`` owners, or at least two owners
    and ``example_repositories`` repositories. A live credential needs at least
    ``min_entropy_bits`` of entropy per character.
    """

    example_owners: int = 3
    example_repositories: int = 20
    min_entropy_bits: float = 2.75
    detectors: tuple[Detector, ...] = DETECTORS


def find_secrets(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    rules: OwnershipRules | None = None,
) -> DataFrame:
    """Return one row per candidate secret in each ``text``, with its corpus-wide frequency.

    The output columns are ``doc_id``, ``kind``, ``start`` and ``end`` (code points, end exclusive),
    ``base``, ``secret_sha256``, ``n_repositories``, ``n_owners`` and ``verdict``. The verdict is
    ``example`` if the value is widely copied, otherwise ``placeholder`` if it has low entropy or
    matches a placeholder pattern, otherwise ``live``.

    Matches of each kind are leftmost and non-overlapping. Texts are never truncated, and null or
    empty texts have no candidates. Null owners count as a single unknown owner, and likewise for
    null repositories. Duplicate rows count once. Other input columns are ignored.
    """
    rules = rules or OwnershipRules()
    candidates = materialize(_extract_candidates(docs, repository, owner, rules))
    ownership = candidates.select("secret_sha256", "owner", "repository").distinct()
    ownership_counts = (
        ownership.groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.expr("sum(count) AS n_repositories"), F.expr("count(*) AS n_owners"))
    )
    n_owners = F.col("n_owners")
    is_widely_copied = (n_owners > 1) & (
        F.col("n_repositories") >= rules.example_repositories
    )
    verdict = (
        F.when((n_owners >= rules.example_owners) | is_widely_copied, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("placeholder")
    )
    spans = candidates.drop("owner", "repository").distinct()
    classified = lookup_join(spans, ownership_counts, "secret_sha256").withColumn(
        "verdict", verdict
    )
    secret_cols = ("secret_sha256", "n_repositories", "n_owners", "verdict")
    return classified.select("doc_id", "kind", "start", "end", "base", *secret_cols)


def group_secrets_by_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with a ``secrets`` array of its base spans and live spans.

    The array is sorted by start, then by kind in ``DETECTORS`` order, and is empty if there are no
    such spans. Rows with the same id, including null, get the same array. Empty input produces
    empty output.
    """
    rank = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    span = F.struct("start", rank.alias("rank"), "end", "kind", "base", "verdict")
    secrets_by_doc = findings.filter("base OR verdict = 'live'").groupBy(
        F.expr("doc_id AS found_in")
    )
    secrets_by_doc = secrets_by_doc.agg(
        F.sort_array(F.collect_list(span)).alias("secrets")
    )
    joined = docs.select("doc_id").join(
        secrets_by_doc, F.expr("doc_id <=> found_in"), "left"
    )
    return joined.select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def shannon_entropy(value: Column) -> Column:
    """Return the Shannon entropy of a string column, in bits per character."""
    length = F.length(value)

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = (length - F.length(F.replace(value, char))) / length
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )


def _extract_candidates(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    rules: OwnershipRules,
) -> DataFrame:
    """Return the hashed detector matches with their start and end offsets.

    Spark has no function that returns the positions of all matches, so offsets are computed as a
    running sum of gap and match lengths.
    """
    texts = docs.select("doc_id", "text", repository, owner)
    texts = texts.toDF("doc_id", "text", "repository", "owner").filter(
        "text IS NOT NULL"
    )
    matches = F.inline(
        F.concat(*(_extract_matches(detector) for detector in rules.detectors))
    )
    key_cols = ("doc_id", "repository", "owner", "text_hash")
    value = F.col("value")
    looks_random = (shannon_entropy(value) >= rules.min_entropy_bits) & ~value.rlike(
        _PLACEHOLDER
    )
    hashed = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .select(*key_cols, matches)
        .withColumns(
            {"secret_sha256": F.sha2(value, 256), "looks_random": looks_random}
        )
        .drop("value")
        .distinct()
    )
    end = F.sum(F.expr("gap + length")).over(
        Window.partitionBy(*key_cols, "kind").orderBy("number")
    )
    with_offsets = hashed.withColumn("end", end).withColumn(
        "start", F.expr("end - length")
    )
    return with_offsets.filter("secret_sha256 IS NOT NULL").drop(
        "text_hash", "number", "gap", "length"
    )


def _extract_matches(detector: Detector) -> Column:
    """Return an ordered array of a detector's matches, each with the length of the preceding gap.

    ``value`` is null if the credential is shorter than the detector's ``min_length``.
    """
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, detector.group).alias("value"),
        F.split("text", detector.pattern).alias("gap"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.base).alias("base"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            F.when(F.length(part["value"]) >= detector.min_length, part["value"]).alias(
                "value"
            ),
        )

    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), to_match_struct
    )
    return F.when(F.col("text").rlike(detector.pattern), matches).otherwise(F.array())

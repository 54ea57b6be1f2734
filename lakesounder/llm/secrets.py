"""Credential detection and redaction, using ownership counts to distinguish live secrets from common examples.

Matches of the three strict patterns are always findings. A fourth, loose pattern for long random-looking tokens has too
many false positives to use on its own. Every candidate value is therefore hashed and classified by its number of
distinct owners and repositories across the corpus:

- ``example``: shared by many owners, so it is assumed to come from documentation, a template or a test.
- ``live``: has a single owner and looks random.
- ``unclear``: anything else.

A loose match becomes a finding only if it is live. The implementation uses only built-in Spark functions. Only matches
and their hashes are shuffled, and findings never contain the secret itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions.columns import ColumnLike, as_column, coalesce_zero
from lakesounder.llm.corpus import Corpus
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.scratch import stage


class Detector(NamedTuple):
    """A regex detection rule. Group ``value_group`` must end the match and have at least ``min_length`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


LOOSE_KIND = "random"
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(LOOSE_KIND, r"[A-Za-z0-9+_-]{20,}"),
)
# Substrings that identify a value as a placeholder.
PLACEHOLDERS = (
    "example",
    "sample",
    "dummy",
    "changeme",
    "placeholder",
    "your",
    "xxxx",
    "0000",
    "123456",
    "abcdef",
)

EXAMPLE = "example"
LIVE = "live"
UNCLEAR = "unclear"


class OwnershipConfig(NamedTuple):
    """Document ownership columns and the thresholds for classifying a value as an example.

    An example has at least ``example_owners`` owners, or multiple owners and at least ``example_repositories``
    repositories. Repositories are scoped to their owner. A null owner or repository counts as a distinct value.
    """

    owner: ColumnLike = "source"
    repository: ColumnLike = "doc_id"
    example_owners: int = 3
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return (doc_id, findings) for every row; a null or empty text has an empty list.

    Each finding contains its ``kind``, the ``start`` and exclusive ``end`` of the match, the secret's ``value_start``
    (all offsets in code points), its SHA-256 ``fingerprint``, its ``n_owners`` and ``n_repositories``, and the
    ``verdict``. Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Findings are
    sorted by start, then by their order in ``DETECTORS``.
    """
    corpus = _build_corpus(docs, ownership)
    fields = (
        "start",
        "rank",
        "kind",
        "value_start",
        "end",
        "fingerprint",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(F.struct(*fields))),
        lambda finding: finding.dropFields("rank"),
    )
    findings_by_key = (
        _detect_secrets(corpus, ownership)
        .groupBy("key")
        .agg(sorted_findings.alias("findings"))
    )
    rows = corpus.rows.select("key", "doc_id").join(findings_by_key, "key", "left")
    return rows.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    marker: str = "[REDACTED]",
    keep_examples: bool = False,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each detected secret in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping or adjacent values share one marker. If given, ``length_column`` is updated with the new character
    count. Rows without findings, including null texts, are unchanged.
    """
    corpus = _build_corpus(docs, ownership)
    findings = _detect_secrets(corpus, ownership)
    if keep_examples:
        findings = findings.filter(F.col("verdict") != EXAMPLE)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("value_start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = findings.select(
        "key",
        "end_byte",
        F.max("end_byte").over(preceding_window).alias("hidden_to"),
        # Values are ASCII, so their byte length equals their length in code points.
        (F.col("end_byte") - F.col("end") + F.col("value_start")).alias("to"),
    )
    starts_redaction = F.col("hidden_to").isNull() | (F.col("to") > F.col("hidden_to"))
    retained_range = F.when(
        starts_redaction, F.struct(coalesce_zero("hidden_to").alias("from"), "to")
    )
    ranges_by_key = gaps.groupBy("key").agg(
        F.sort_array(F.collect_list(retained_range)).alias("shown"),
        F.max("end_byte").alias("tail"),
    )

    def redact_text(utf8: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            return F.substring(
                utf8, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        segments = F.transform(
            "shown",
            lambda byte_range: decode_range(byte_range["from"], byte_range["to"]),
        )
        return F.concat_ws(
            marker, segments, decode_range(F.col("tail"), F.length(utf8))
        )

    # Slicing bytes avoids scanning from the start of the text. The one-element array ensures it is encoded only once.
    redacted = F.transform(F.array(F.col("row.text").cast("binary")), redact_text)[0]
    is_clean = F.col("tail").isNull()
    rows = join_lookup(
        corpus.rows.select("key", "row"), ranges_by_key, ["key"], "key", "left"
    )
    text = F.when(is_clean, F.col("row.text")).otherwise(redacted)
    rows = rows.withColumn("row", F.col("row").withField("text", text))
    if length_column:
        length = F.when(is_clean, F.col("row")[length_column]).otherwise(
            F.length("row.text")
        )
        rows = rows.withColumn("row", F.col("row").withField(length_column, length))
    return rows.select("row.*")


def _build_corpus(docs: DataFrame, ownership: OwnershipConfig) -> Corpus:
    return Corpus(
        docs,
        owner=as_column(ownership.owner),
        repository=as_column(ownership.repository),
    )


def _detect_secrets(corpus: Corpus, ownership: OwnershipConfig) -> DataFrame:
    candidates = stage(_candidates(corpus.distinct))
    # Each step aggregates map-side, so even a hot value shuffles only one row per task, owner and repository.
    ownership_counts = (
        candidates.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    n_owners = F.col("n_owners")
    is_widely_copied = (n_owners > 1) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when((n_owners >= ownership.example_owners) | is_widely_copied, EXAMPLE)
        .when((n_owners == 1) & F.col("looks_random"), LIVE)
        .otherwise(UNCLEAR)
    )
    classified = join_lookup(
        candidates, ownership_counts, ["fingerprint"], "key"
    ).withColumn("verdict", verdict)

    is_strict = F.col("kind") != LOOSE_KIND
    running_window = (
        Window.partitionBy("key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    classified = classified.withColumn(
        "is_new",
        F.col("end")
        > coalesce_zero(F.max(F.when(is_strict, F.col("end"))).over(running_window)),
    )
    return classified.filter(is_strict | (F.col("is_new") & (F.col("verdict") == LIVE)))


def _candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate match, with offsets computed as a running sum of match and gap lengths."""
    all_matches = F.flatten(
        F.array(
            *(
                _extract_matches(rank, detector)
                for rank, detector in enumerate(DETECTORS)
            )
        )
    )
    running_window = (
        Window.partitionBy("key", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.select("key", "owner", "repository", F.inline(all_matches))
        .withColumns(
            {
                "end": F.sum("advance").over(running_window),
                "end_byte": F.sum("byte_advance").over(running_window),
            }
        )
        .filter(
            F.col("is_long_enough")
            & (F.col("looks_random") | (F.col("kind") != LOOSE_KIND))
        )
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "value_start": F.col("end") - F.col("value_length"),
            }
        )
        .drop(
            "number",
            "advance",
            "byte_advance",
            "length",
            "value_length",
            "is_long_enough",
        )
    )


def _extract_matches(rank: int, detector: Detector) -> Column:
    def build_match_struct(pair: Column, index: Column) -> Column:
        match, gap = pair["match"], pair["gap"]
        value = (
            F.regexp_extract(match, detector.pattern, detector.value_group)
            if detector.value_group
            else match
        )
        fields = {
            "rank": F.lit(rank),
            "kind": F.lit(detector.kind),
            "number": index,
            "advance": F.length(gap) + F.length(match),
            "byte_advance": F.octet_length(gap) + F.octet_length(match),
            "length": F.length(match),
            "value_length": F.length(value),
            "is_long_enough": F.length(value) >= detector.min_length,
            "looks_random": _looks_random(value),
            "fingerprint": F.sha2(value, 256),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def zip_with_gaps(matches: Column) -> Column:
        # Most texts have no matches, so skip the second regex scan for them.
        gaps = F.when(
            F.size(matches) > 0,
            F.slice(F.split("text", detector.pattern), 1, F.size(matches)),
        ).otherwise(matches)
        return F.zip_with(
            matches,
            gaps,
            lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")),
        )

    matches = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
    return F.transform(
        F.transform(F.array(matches), zip_with_gaps)[0], build_match_struct
    )


def _looks_random(value: Column) -> Column:
    """Check that a value interleaves letters and digits, has enough distinct characters and is not a placeholder."""
    is_mixed = value.rlike("[A-Za-z][0-9]") & value.rlike("[0-9][A-Za-z]")
    has_diverse_chars = F.size(F.array_distinct(F.split(value, ""))) >= F.least(
        F.lit(10), F.length(value) * 0.6
    )
    return is_mixed & ~value.rlike(f"(?i){'|'.join(PLACEHOLDERS)}") & has_diverse_chars

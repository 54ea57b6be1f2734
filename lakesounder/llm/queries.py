"""Predefined queries built on the corpus operators. Each is a function ``(spark, corpus_dir) -> DataFrame``.

``corpus_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Where an operator returns text or
token ids, the query reports their sizes and digests. Tokenizer files are loaded from the ``TOKENIZER_DIR`` directory.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesounder.llm import secrets, toxicity
from lakesounder.llm.domains import DomainClassifier
from lakesounder.llm.mixing import Mixture, compute_sampling_rates
from lakesounder.llm.near_duplicates import cluster_near_duplicates
from lakesounder.llm.neighbours import find_nearest_neighbours
from lakesounder.llm.packing import pack_documents
from lakesounder.llm.quality import fit_line_model, evaluate_quality
from lakesounder.llm.repeats import remove_repeated_substrings
from lakesounder.llm.token_files import read_token_files, write_token_files
from lakesounder.llm.tokenizer import DocumentTokenizer
from lakesounder.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from lakesounder.scaling.scratch import scratch_folder

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Treat each source as an owner with one repository per language.
OWNERSHIP = secrets.OwnershipConfig(owner="source", repository="lang")
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.18, "de": 0.18, "es": 0.14}

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other),
degrees AS (SELECT doc_id, count(other) AS n_links FROM sizes LEFT JOIN links USING (doc_id) GROUP BY doc_id)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, n_links
FROM reachable JOIN sizes USING (doc_id) JOIN degrees USING (doc_id) GROUP BY ALL
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    return DocumentTokenizer(
        spark,
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)),
        END_ID,
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of doc_ids held out for testing. Toxicity models must not train on their labels."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def fit_toxicity_model(spark: SparkSession, corpus_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return toxicity.ToxicityModel.fit(
        read_table(spark, corpus_dir, "documents"), labels
    )


def fit_language_classifier(spark: SparkSession, corpus_dir: str) -> DomainClassifier:
    """Train a language classifier on the reviewed documents, i.e. those in ``labels``."""
    docs = read_table(spark, corpus_dir, "documents")
    languages = docs.select("doc_id", F.col("lang").alias("domain"))
    reviewed = languages.join(
        read_table(spark, corpus_dir, "labels").select("doc_id"), "doc_id", "left_semi"
    )
    return DomainClassifier.fit(docs, reviewed, list(LANGUAGE_WEIGHTS))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    packed = pack_documents(docs, load_default_tokenizer(docs.sparkSession))
    pieces = packed.pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pieces.join(
        packed.sequences.select("sequence_id", "step"), "sequence_id"
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated substrings of at least 200 bytes."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using five-word shingles and Jaccard similarity >= 0.75."""
    return cluster_near_duplicates(
        read_table(spark, corpus_dir, "documents"), count_links=True
    )


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the credentials found in each document, with counts of likely live secrets and copied examples."""

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda f: F.concat_ws(":", f["kind"], f[start_field], f["end"]),
            ),
            ",",
        )

    strict_findings = F.filter(
        "findings", lambda finding: finding["kind"] != secrets.LOOSE_KIND
    )
    return secrets.find_secrets(
        read_table(spark, corpus_dir, "documents"), OWNERSHIP
    ).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(strict_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        format_spans(F.col("findings"), "value_start").alias("value_spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in (secrets.LIVE, secrets.EXAMPLE)
        ),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the held-out labels."""
    scored = toxicity.score_toxicity(
        read_table(spark, corpus_dir, "documents"),
        fit_toxicity_model(spark, corpus_dir),
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to its host's trust and distrust scores."""
    return filter_urls(read_table(spark, corpus_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    docs = read_table(spark, corpus_dir, "documents")
    return evaluate_quality(
        docs, fit_line_model(docs, read_table(spark, corpus_dir, "labels"))
    ).drop("is_content")


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each vec_id divisible by 20."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024, 2,048 and 4,096 tokens."""
    return build_packing_plan(read_table(spark, corpus_dir, "documents"))


def language_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target share of the words."""
    docs = read_table(spark, corpus_dir, "documents")
    rates = compute_sampling_rates(
        docs, fit_language_classifier(spark, corpus_dir), Mixture(LANGUAGE_WEIGHTS)
    )
    posteriors = {
        f"p_{language}": F.col("posteriors")[i]
        for i, language in enumerate(LANGUAGE_WEIGHTS)
    }
    return rates.withColumns(posteriors).drop("posteriors")


def token_export(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to token files on scratch storage, then read them back and report counts and checksums."""
    folder = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, corpus_dir, "documents"),
        load_default_tokenizer(spark),
        folder.uri,
    )
    folder.remove_at_exit()
    return read_token_files(spark, folder.uri).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

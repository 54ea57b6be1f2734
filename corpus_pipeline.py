"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the corpus directory, whose labels
are used to train the models. Each stage consumes the full output of the previous one, and all but the last preserve the
input columns. See each operator's docstring for null, empty and duplicate row handling. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesounder.llm import queries
from lakesounder.llm.mixing import Mixture, mix_documents
from lakesounder.llm.near_duplicates import drop_near_duplicates
from lakesounder.llm.secrets import redact_secrets
from lakesounder.llm.toxicity import drop_toxic
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.scratch import stage


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Documents with no words are kept."""
    return drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. All documents are kept; those without credentials are unchanged."""
    return redact_secrets(docs, queries.OWNERSHIP, length_column="n_chars")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages. Upsampling the others would reintroduce duplicates."""
    mixture = Mixture(queries.LANGUAGE_WEIGHTS, max_rate=1.0)
    return mix_documents(docs, queries.fit_language_classifier(spark, sf_dir), mixture)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences and return the position of each chunk."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging each result as Parquet for the next stage to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    with Workspace(spark) as workspace:
        for _, stage_fn in upstream_stages:
            docs = workspace.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))

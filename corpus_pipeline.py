"""From raw documents to a training mix.

Five stages, each a function of (spark, docs, folder of the corpus tables):
documents without a recognisable language go, then those of poor quality, then
all but one of each group of near duplicates, then those that hold a benchmark
item; the rest is mixed to the target weights of its sources. A stage reads
the Parquet table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import held_out, read_corpus
from spendlens.llm.decontamination import keep_uncontaminated
from spendlens.llm.language_id import keep_identified, train_language_model
from spendlens.llm.mixing import mix
from spendlens.llm.near_duplicates import keep_one_of_each
from spendlens.llm.quality import keep_good, labelled_statistics, train_quality_model
from spendlens.session import job_dir


def language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_identified(docs, train_language_model(docs.where(~held_out(F.col("doc_id")))))


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    labels = read_corpus(spark, base_dir, "labels")
    return keep_good(docs, train_quality_model(labelled_statistics(docs, labels), text="stats"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_uncontaminated(docs, read_corpus(spark, base_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mix(docs)


STAGES = [("language", language), ("quality", quality), ("near_duplicates", near_duplicates),
          ("decontamination", decontamination), ("mixing", mixing)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; their tables stay in the shared checkpoint folder."""
    docs, folder = read_corpus(spark, base_dir, "documents"), job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

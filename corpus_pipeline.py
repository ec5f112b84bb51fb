"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data folder) and
returns a DataFrame that is written as Parquet and read back as the next
step's documents; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import mixing, ngram_join, packing, quality_rules
from fleetlife.llm.common import ship_library, written
from fleetlife.llm.tokens import default_tokenizer
from fleetlife.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned quality rules let pass."""
    return quality_rules.keep_good(docs, quality_rules.learn_rules(docs, read_table(spark, folder, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id."""
    ship_library(spark)
    groups = ngram_join.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def draw_target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that source, language and topic approach their target shares."""
    ship_library(spark)
    return mixing.draw_mix(docs, default_tokenizer()).where(F.col("_mix.kept")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of the remaining documents and its place in a training sequence."""
    ship_library(spark)
    return packing.pack(packing.token_pieces(docs, default_tokenizer(), end=0))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", draw_target_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""The corpus operators applied to whole tables of a data folder.

Each function takes a session and a folder of Parquet tables (``documents``,
``pages``, ``labels``, ``benchmark``) and returns one row per document, page,
piece or hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import (
    alignment, html_text, language_model, lexical_search, line_dedup, mixing, ngram_join, packing, quality_rules, token_files, url_filter,
)
from fleetlife.llm.common import ship_library
from fleetlife.llm.tokens import default_tokenizer
from fleetlife.session import run_dir
from fleetlife.sources.tables import read_table

#: Url rules: a host with its subdomains, and how their paths start.
ALLOW = ("example.net/en/", "org/fr/")
BLOCK = ("net/", "example.com/de/")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_library(spark)
    return read_table(spark, folder, name)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of the documents, and under word frequencies alone."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aside = language_model.held_out(F.col("doc_id"))
    scores = language_model.score(docs, language_model.train(docs.where(~aside)))
    return scores.select("doc_id", aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the coded token files, read back from them."""
    path = run_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), path, default_tokenizer(), end=1)
    return token_files.read_tokens(spark, path).drop("ids")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = _table(spark, folder, "pages")
    return html_text.extract(pages, html_text.learn_weights(pages))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, topic, weight and probability in the mix, and whether it is drawn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return mixing.draw_mix(docs, default_tokenizer()).select("doc_id", "source", "lang", "_mix.*")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and rule, and whether its url is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), ALLOW, BLOCK)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and the verdict of the rules learned from ``labels``."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.learn_rules(docs, _table(spark, folder, "labels")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a training sequence."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), default_tokenizer(), end=0))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and its group of near duplicates."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, how many of them ten documents or more share, and the checksum of the rest."""
    kept = line_dedup.drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test items."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens by two tokenizers cover each other, scored by the whole corpus's linked ids."""
    documents, _ = alignment.align(_table(spark, folder, "documents"), default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model"))
    return documents

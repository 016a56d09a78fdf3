"""The corpus operators as jobs over a folder of tables: ``job(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.decontamination import find_leaks
from lectern.llm.language_model import score_texts
from lectern.llm.licences import find_licences
from lectern.llm.mixing import mix_sources
from lectern.llm.neighbours import nearest_vectors
from lectern.llm.packing import pack_documents
from lectern.llm.repeated_sentences import remove_repeats
from lectern.llm.secrets import labelled_findings, secret_report, train_network
from lectern.llm.similar_texts import similar_texts
from lectern.llm.toxicity import document_labels, fit_chain, score_chain

CHAIN = ["low_quality", "toxic"]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def every_fifth(key: str) -> Column:
    """Whether the checksum of an id leaves 1 when divided by 5."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return find_licences(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_texts(_table(spark, base_dir, "documents"))


def document_likelihood(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's log probability, learned from four fifths of them."""
    return score_texts(_table(spark, base_dir, "documents"), every_fifth("doc_id"),
                       vocabulary or tokenizer_file("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents without passages that an earlier document has."""
    return remove_repeats(_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in the documents."""
    documents = _table(spark, base_dir, "documents")
    return secret_report(documents, train_network(*labelled_findings(documents)))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probabilities of low quality and toxicity, and the verdict."""
    documents = _table(spark, base_dir, "documents")
    chain = fit_chain(document_labels(documents, _table(spark, base_dir, "labels")), CHAIN)
    return score_chain(documents, chain)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The documents' tokens packed into sequences of 2048."""
    return pack_documents(_table(spark, base_dir, "documents"),
                          tokenizer or tokenizer_file("byte_bpe_50k.json"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mixture of one and a half times the corpus takes of each document."""
    return mix_sources(_table(spark, base_dir, "documents"), weights=[5, 2, 1], share=1.5)

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is written as Parquet
to the shared directory before the next stage starts. Every stage except the last preserves its input columns. See the
operator that a stage calls for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from geodispatch.llm.documents import read_corpus
from geodispatch.llm.exact_dedup import drop_exact_duplicates
from geodispatch.llm.language import filter_known_languages
from geodispatch.llm.mixing import resample_documents
from geodispatch.llm.packing import pack_with_checksums
from geodispatch.llm.simhash import drop_near_duplicates
from geodispatch.llm.tokens import Vocabulary
from geodispatch.workspace import scratch_scope, new_work_dir


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the corpus's labelled languages."""
    return filter_known_languages(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping the largest id. Rows with a null id are dropped."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source approximates its target."""
    return resample_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences and return the segments with their ids."""
    return pack_with_checksums(docs, Vocabulary.load())


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, deleting each stage's scratch tables when it ends."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_work_dir(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
    return docs

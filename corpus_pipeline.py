"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate and encode.

Each stage is a function of (spark, docs, sf_dir). `docs` is the output of the previous stage, and
`sf_dir` is the corpus directory, which also contains the labels and the benchmark. Every stage
except the last returns a subset of its input rows with the columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from closebook.llm.corpus import read_table, store
from closebook.llm.decontamination import drop_contaminated
from closebook.llm.exact_dedup import drop_exact_copies
from closebook.llm.quality import drop_low_quality
from closebook.llm.queries import default_tokenizer, encode_with_digests, quality_model
from closebook.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the corpus's quality model. Null and blank texts are dropped."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_copies(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per connected component of SimHashes within 3 bits."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words in benchmark passages. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return SentencePiece IDs with digests of the IDs and decoded text, treating null as empty."""
    return encode_with_digests(docs, default_tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

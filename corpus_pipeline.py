"""Turn a raw corpus into tokenised training data, in five stages.

Usage: spark-submit corpus_pipeline.py CORPUS OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. Its output is materialised to shared storage before the next stage
starts. All but the last stage preserve the columns of ``docs``, including any extra ones. Texts are
never truncated, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import bpe
from gaugeline.llm.boilerplate import drop_boilerplate_lines
from gaugeline.llm.corpus import Corpus, load_standard_vocabulary
from gaugeline.llm.decontamination import drop_contaminated
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.llm.quality import fit_quality_model, filter_by_quality_score
from gaugeline.plans.scratch import materialize
from gaugeline.session import get_session

MIN_BOILERPLATE_PAGES = 5


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null and empty texts are dropped."""
    corpus = Corpus(spark, sf_dir)
    return filter_by_quality_score(
        docs, fit_quality_model(corpus.documents(), corpus.training_labels())
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, recompute ``n_chars`` and drop boilerplate-only documents.

    Exact duplicates count as one page, so a heavily duplicated text reaches deduplication, which keeps one copy.
    A line must also appear on several pages; otherwise two near-duplicates on a small site would both be removed.
    """
    other_columns = F.struct("*").dropFields("text").alias("row")
    pages = docs.select("doc_id", "source", "text", other_columns)
    cleaned = drop_boilerplate_lines(
        pages, min_pages=MIN_BOILERPLATE_PAGES, copies_count_once=True
    )
    cleaned = cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return cleaned.select(*(row[name].alias(name) for name in docs.columns))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest id per group. Null ids are dropped."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. ``lossless`` is true if the ids decode back to the text.

    A null text is treated as empty.
    """
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    new_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "lossless": is_lossless,
    }
    return (
        bpe.round_trip(docs, load_standard_vocabulary())
        .withColumns(new_columns)
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents and return the tokenised result."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into tokenised training data."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    arguments = parser.parse_args()
    run(get_session(), arguments.corpus).write.parquet(arguments.output)

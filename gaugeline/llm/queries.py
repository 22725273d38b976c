"""Queries that apply the corpus operators to full tables with standard parameters.

Every public function takes ``(spark, data_dir)``, where ``data_dir`` is a :class:`~gaugeline.llm.corpus.Corpus`
directory. Queries that can be expressed in SQL have an adjacent constant with a simple, unoptimized
DuckDB reference query. The tests compare each function's output against its reference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import bpe
from gaugeline.llm.boilerplate import (
    BOILERPLATE_RATIO,
    MIN_PAGES,
    drop_boilerplate_lines,
)
from gaugeline.llm.corpus import Corpus, is_held_out, load_standard_vocabulary
from gaugeline.llm.decontamination import find_benchmark_matches, count_matched_words
from gaugeline.llm.licenses import with_licenses
from gaugeline.llm.near_duplicates import near_duplicate_components
from gaugeline.llm.page_differencing import extract_main_text
from gaugeline.llm.passages import find_repeated_passages, remove_passages
from gaugeline.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, with_quality
from gaugeline.llm.vector_search import quantize, top_k_inner_product

VECTOR_SCALE = 256
QUERY_EVERY = 50


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        Corpus(spark, data_dir).documents(), load_standard_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that are exact or near duplicates of one in an earlier document.

    Each row includes the length and digest of its document after all such passages are removed.
    Documents absent from the result are unchanged.
    """
    docs = Corpus(spark, data_dir).documents().select("doc_id", "text")
    passages = find_repeated_passages(docs)
    cleaned = remove_passages(docs, passages).select(
        "doc_id",
        F.length("text").cast("bigint").alias("cleaned_chars"),
        F.sha2("text", 256).alias("cleaned_sha256"),
    )
    return passages.join(cleaned.distinct(), "doc_id")


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding, ranked by quantized inner product."""
    embeddings = Corpus(spark, data_dir).embeddings()
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, k=5
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license (null if none) and all detected license notices."""
    scanned = with_licenses(Corpus(spark, data_dir).documents())
    best_match = F.get(
        F.filter(
            "licenses", lambda match: match["dice"] == F.array_max("licenses.dice")
        ),
        0,
    )
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS list
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([list[i:i + 4] FOR i IN generate_series(1, greatest(1, len(list) - 4))]) AS shingle
    FROM words WHERE len(list) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reach(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, links.other_id FROM reach JOIN links ON links.doc_id = reach.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicate_components(Corpus(spark, data_dir).documents())


BENCHMARK_CONTAMINATION_SQL = r"""
WITH words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(list), 10) AS width FROM words WHERE doc_id IS NULL AND len(list) > 0
), windows AS (
    SELECT doc_id, item_id, width,
           unnest([{'start': i, 'phrase': list[i:i + width - 1]} FOR i IN range(1, len(list) - width + 2)]) AS w
    FROM words JOIN widths ON doc_id IS NOT NULL OR width = least(len(list), 10)
), hits AS (
    SELECT d.doc_id, b.item_id::VARCHAR AS item, unnest(range(d.w.start, d.w.start + d.width)) AS word
    FROM windows d JOIN windows b ON d.w.phrase = b.w.phrase
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
)
SELECT doc_id, any_value(len(list)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark text, and summarize the matched items."""
    corpus = Corpus(spark, data_dir)
    doc_matches = find_benchmark_matches(corpus.documents(), corpus.benchmark())
    item_ids = F.array_sort(
        F.array_distinct(
            F.array_compact(F.col("matches.item_id").cast("array<string>"))
        )
    )
    return doc_matches.select(
        "doc_id",
        "n_words",
        count_matched_words(F.col("matches")).alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


DOCUMENTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(list) AS line, generate_subscripts(list, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS list FROM documents))
), judged AS (
    SELECT *, content <> '' AND pages >= {MIN_PAGES} AND pages / site_pages > {BOILERPLATE_RATIO} AS dropped
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages,
                 (SELECT count(*) FROM documents d WHERE d.source IS NOT DISTINCT FROM lines.source) AS site_pages
          FROM lines)
)
SELECT doc_id, d.source,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''), NULL) AS text,
       count(line) AS n_lines, count(line) FILTER (dropped) AS n_dropped
FROM documents d LEFT JOIN judged USING (doc_id) GROUP BY doc_id, d.source
"""


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    return drop_boilerplate_lines(
        Corpus(spark, data_dir).documents().select("doc_id", "source", "text")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(Corpus(spark, data_dir).pages()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    corpus = Corpus(spark, data_dir)
    model = fit_quality_model(corpus.documents(), corpus.training_labels())
    return with_quality(corpus.documents(), model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "quality.score",
        (F.col("quality.score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )

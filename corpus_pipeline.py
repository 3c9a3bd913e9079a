"""Pipeline that converts raw documents into packed training sequences.

Filters out toxic documents, then documents in unknown languages, and keeps one row per near-duplicate group.
It then redacts secrets and packs the remaining text. Every stage except the last returns exactly the columns of
``documents``. The toxicity lexicon and the language model are trained on tables in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from cardsieve.llm import language, minhash, queries, secret_scan, toxicity
from cardsieve.runtime.workspace import staged
from cardsieve.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored as toxic. Null and empty texts are kept; nothing is dropped if there are no toxic labels."""
    return toxicity.drop_toxic(
        _select_document_columns(docs), queries.build_toxicity_lexicon(spark, sf_dir)
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain no letters (including null and empty texts) or match none of the corpus languages."""
    model = language.train_language_model(
        queries.prepare_text_table(read_table(spark, sf_dir, "documents"))
    )
    return language.filter_by_language(_select_document_columns(docs), model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows at 80% Jaccard similarity over five-word shingles. Rows with no words or no ID are kept."""
    return minhash.drop_near_duplicates(_select_document_columns(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and ``n_chars`` is recomputed for changed texts."""
    redacted = secret_scan.redact_secrets(
        _select_document_columns(docs).withColumn("before", xxhash64("text"))
    )
    return redacted.withColumn(
        "n_chars", expr("if(xxhash64(text) = before, n_chars, length(text))")
    ).drop("before")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences. A null or empty text contributes only its end token."""
    return queries.build_packing_plan(_select_document_columns(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return queries.prepare_text_table(docs.select(*DOCUMENT_COLUMNS))

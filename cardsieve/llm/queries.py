"""Queries that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cardsieve.llm import (
    embedding_dedup,
    language,
    merge_dropout,
    minhash,
    packing,
    permutation_index,
    secret_scan,
    toxicity,
    warc,
)
from cardsieve.llm.tokenization import TextEncoder, tokenizer_path
from cardsieve.runtime.skew import ensure_parallelism
from cardsieve.runtime.workspace import resolve_output_dir
from cardsieve.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Selects the 20% of documents whose labels are held out from training for evaluation.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document using a model trained on the labelled documents.

    Each row has either a ``page_id`` or a ``doc_id``. Documents have no declared language and use ``source`` as host.
    """
    docs = _read_documents(spark, data_dir)
    pages = prepare_text_table(read_table(spark, data_dir, "pages"))
    page_key = expr("struct(bigint(NULL) AS doc_id, page_id) AS key")
    features = pages.select(page_key, *language.extract_page_evidence()).unionByName(
        docs.selectExpr(
            "struct(doc_id, bigint(NULL) AS page_id) AS key",
            "text",
            "NULL AS declared",
            "source AS host",
        )
    )
    predictions = language.identify_languages(
        features, language.train_language_model(docs)
    )
    return predictions.select("key.*", *predictions.columns[1:])


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisit records, and read them back as a page inventory."""
    chunks = warc.chunk_records(
        warc.build_page_records(
            prepare_text_table(read_table(spark, data_dir, "pages"))
        )
    )
    manifest = warc.write_archives(
        chunks, resolve_output_dir(spark, "warc", output_dir)
    )
    return warc.build_page_inventory(warc.read_archives(manifest)).drop("url")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return permutation_index.search(
        permutation_index.build_index(embeddings), embeddings.where("vec_id % 100 = 0")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's sequence id and offset."""
    return build_packing_plan(_read_documents(spark, data_dir))


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its cluster, and whether it is kept."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def segment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids with 10% BPE dropout and report whether it round-trips."""
    model = merge_dropout.load_model(spark, tokenizer_path(PIECE_MODEL))
    return merge_dropout.encode(_read_documents(spark, data_dir), model).withColumn(
        "n_pieces", size("ids")
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on four-word shingles, and whether it is kept."""
    settings = minhash.MinHashConfig(shingle_words=4)
    return minhash.find_near_duplicates(
        _read_documents(spark, data_dir), settings
    ).drop("n_rows")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained on the labels outside the holdout set."""
    prediction = toxicity.toxicity(build_toxicity_lexicon(spark, data_dir)).alias(
        "verdict"
    )
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", prediction)
        .selectExpr(
            "doc_id",
            f"{HOLDOUT_PREDICATE} AS held_out",
            "verdict.score",
            "int(verdict.score >= 0.5) AS predicted",
            "verdict.n_matches",
        )
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning a count per base kind, a digest of those spans, and all spans.

    Spans of a base kind cover the full match, so the span of an assignment starts at the variable name.
    """

    def expand_span(span: Column) -> Column:
        return span.withField(
            "start",
            when(span.kind.isin(*base_kinds), span.match_start).otherwise(span.start),
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    findings = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return findings.withColumn(
        "spans", sort_array(transform("spans", expand_span))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def build_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_PREDICATE})")
    return toxicity.learn_lexicon(_read_documents(spark, data_dir), labels)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Split and pack ``docs``, replacing each piece's token ids with a CRC32 checksum."""
    pieces = packing.split_into_pieces(
        docs, TextEncoder.load(docs.sparkSession, tokenizer_path(BYTE_TOKENIZER))
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def prepare_text_table(df: DataFrame) -> DataFrame:
    """Ensure ``df`` has enough partitions for all cores, and limit the Arrow batches sent to Python to 4 MB.

    This sets the batch size for the whole session, unless it is already configured. At Spark's default of
    64 MB, in-flight copies of a batch use hundreds of megabytes of off-heap memory per task.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES, "4m")
    return ensure_parallelism(df)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_text_table(read_table(spark, data_dir, "documents"))

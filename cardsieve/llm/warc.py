"""Read and write WARC archives as a table of chunks, so that no record has to fit in memory.

Each row holds a size-limited slice of one record's payload, keyed by record ID and chunk number. Reading
adds the cumulative payload length and SHA-1, so a record's last row describes the full payload. Writing
accepts the same table, so archives can be filtered and rewritten regardless of record size.

Tasks open the files with ``pyarrow.fs``, which supports mounted directories, HDFS and common object stores.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions.barrier import bind
from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.warc_streams import Chunk, read_chunks, write_chunks
from cardsieve.runtime import files, settings
from cardsieve.runtime.joins import join_lookup
from cardsieve.runtime.workspace import staged

register_module_by_value(__name__)

CHUNK_BYTES = 1 << 20
FILE_BYTES = 128 << 20
MIN_REVISIT_BYTES = 1000
CHUNK_SCHEMA = (
    "record_id string, chunk_no bigint, is_last boolean, headers map<string,string>, http_head binary, data binary, "
    "n_bytes bigint, sha1 string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 1024


def build_page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a WARC record (record_id, headers, http_head, payload) for each row of ``pages`` (page_id, url, html).

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes a response record, and the
    others become revisit records that reference it and have no payload. A page without an ID is always a
    response, a page without a URL gets a URN, and duplicate rows produce duplicate records. Deduplication
    groups by SHA-256 hash, never by the payload itself.
    """
    df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS payload",
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    candidates = df.where(
        (length("payload") >= min_revisit_bytes) & isnotnull("page_id")
    )
    originals = candidates.groupBy("content").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("first")
    )
    df = join_lookup(
        df,
        staged(originals.where("first < original").drop("first")),
        ["content"],
        "left",
    )

    is_revisit = coalesce(col("page_id") != col("original"), lit(False))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_head = format_string(_HTTP_HEAD, length("payload")).cast("binary")
    date = lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    sanitized_url = nullif(
        regexp_replace(make_valid_utf8("url"), r"[\x00-\x20\x7f]", "%20"), lit("")
    )
    headers = {
        "warc-type": when(is_revisit, "revisit").otherwise("response"),
        "warc-date": date,
        "warc-target-uri": coalesce(
            sanitized_url, format_string("urn:page:%d", "page_id")
        ),
        "warc-payload-digest": concat(lit("sha1:"), sha1("payload")),
        "warc-profile": when(is_revisit, _REVISIT_PROFILE),
        "warc-refers-to": when(
            is_revisit, _record_id(date, col("original").cast("string"))
        ),
        "warc-refers-to-date": when(is_revisit, date),
        "page-id": col("page_id").cast("string"),
        "content-type": lit("application/http; msgtype=response"),
        "content-length": (
            length(http_head).cast("bigint") + length(stored_payload)
        ).cast("string"),
    }
    return df.select(
        _record_id(
            date, expr("nvl(string(page_id), concat_ws(' ', hex(content), url))")
        ).alias("record_id"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        http_head.alias("http_head"),
        stored_payload.alias("payload"),
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split records (record_id, headers, http_head, payload) into chunks. An empty payload yields one empty chunk."""

    def split(payload: Column) -> Column:
        starts = sequence(lit(1), greatest(length(payload), lit(1)), lit(chunk_bytes))
        return transform(
            starts,
            lambda start: struct(
                (length(payload) - start < chunk_bytes).alias("is_last"),
                substring(payload, start, chunk_bytes).alias("data"),
            ),
        )

    chunks = records.select(
        "record_id",
        "headers",
        "http_head",
        posexplode(bind(expr("nvl(payload, X'')"), split)),
    )
    return chunks.selectExpr(
        "record_id",
        "bigint(pos) AS chunk_no",
        "col.is_last",
        "headers",
        "http_head",
        "col.data",
    )


def write_archives(
    chunks: DataFrame, output_dir: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Stream a chunk table into ``output_dir/archives`` and return the manifest (path, n_records, n_bytes).

    A record's chunks must be contiguous and ordered within a partition, as produced by ``chunk_records`` and
    ``read_archives``. Spark commits the manifest to ``output_dir/manifest``, which must not exist yet. It only
    lists files from successful task attempts, so orphaned files from a lost executor are never read.
    """
    archive_dir = files.qualify_path(chunks.sparkSession, f"{output_dir}/archives")

    def write_partition(batches):
        slices = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        partition_chunks = (
            Chunk(**row)
            for part in slices
            for row in part.to_pylist(maps_as_pydicts="strict")
        )
        for path, n_records, n_bytes in write_chunks(
            partition_chunks, archive_dir, file_bytes
        ):
            yield pa.record_batch(
                {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    input_df = chunks.select(
        "record_id", "chunk_no", "is_last", "headers", "http_head", "data"
    )
    manifest = input_df.mapInArrow(
        write_partition, "path string, n_records bigint, n_bytes bigint"
    )
    manifest.write.parquet(f"{output_dir}/manifest", mode="errorifexists")
    return chunks.sparkSession.read.schema(manifest.schema).parquet(
        f"{output_dir}/manifest"
    )


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives at the URIs in the ``path`` column into a chunk table. A corrupt archive fails the job.

    Header names are lowercased. The header block of an HTTP message is stored separately from its payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches):
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for rows in _batch_chunks(
            chunk for path in paths for chunk in read_chunks(path, chunk_bytes)
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema)

    paths = (
        manifest.select("path")
        .dropna()
        .repartition(settings.shuffle_partitions(manifest.sparkSession))
    )
    return paths.mapInArrow(read_partition, CHUNK_SCHEMA)


def build_page_inventory(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit: page_id, payload_bytes, payload_digest, record_type, refers_to, url.

    The length and SHA-1 are the values computed on read. A revisit inherits them from the response it references,
    and ``refers_to`` is that response's page ID. All three are null if the response is missing from ``chunks``.
    """
    records = staged(
        chunks.where(
            "is_last AND headers['warc-type'] IN ('response', 'revisit')"
        ).selectExpr(
            *("record_id", "n_bytes", "sha1"),
            "try_cast(headers['page-id'] AS bigint) AS page_id",
            "headers['warc-type'] AS record_type",
            "headers['warc-refers-to'] AS target",
            "headers['warc-target-uri'] AS url",
        )
    )
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS target", "struct(page_id, n_bytes, sha1) AS original"
    )
    revisited = responses.join(
        records.select("target").dropna().distinct(), "target"
    ).dropDuplicates(["target"])
    return join_lookup(records, staged(revisited), ["target"], "left").selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.n_bytes, n_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original.sha1, sha1) AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
        "url",
    )


def _record_id(date: Column, page_key: Column) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response and task retries write the same IDs."""
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(
        md5(concat(date, page_key)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk.data) + len(chunk.http_head or b"")
        if batch_bytes >= _BATCH_BYTES or len(batch) == _BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

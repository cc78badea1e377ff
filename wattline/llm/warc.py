r"""Web archives: writing records, reading them back, and assembling captures.

Archives are text files of records that each end with two line ends, compressed as a
whole.  A capture is a response, or a revisit that refers to an earlier response with the
same payload, together with the request and metadata records that name it, or are named by
it, as concurrent.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Records of one archive, which is read whole by one task.
ARCHIVE_RECORDS = 6000
CAPTURES = ("response", "revisit")
RECORD = "record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, payload_digest string, block binary"
_FIELDS = {b"warc-record-id": 0, b"warc-type": 1, b"warc-target-uri": 2, b"warc-concurrent-to": 3, b"warc-refers-to": 4, b"warc-payload-digest": 5}


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text in UTF-8, without a label."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def first_of_equal(payloads: DataFrame, id_col: str, digest: str, size: str, least_bytes: int = 0) -> DataFrame:
    """Adds ``first_id``, the smallest id among payloads with the same digest; null for it and for smaller payloads.

    Null digests have no equal.
    """
    big = F.col(size) >= least_bytes
    firsts = payloads.where(big).groupBy(digest).agg(F.min(id_col).alias("first_id"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    found = payloads.join(firsts, digest, "left")
    return found.withColumn("first_id", F.when(big & (F.col("first_id") != F.col(id_col)), F.col("first_id")))


def record(record_id: Column, record_type: Column, target_uri: Column, block: Column, concurrent_to: Column | None = None, refers_to: Column | None = None, digest: Column | None = None) -> Column:
    """One record as text, without the line ends that close it; null fields are left out."""

    def line(name: str, value: Column | None) -> Column:
        return F.lit("") if value is None else F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    body = F.coalesce(block, F.lit(""))
    # A line end inside an address would end its line.
    uri = F.regexp_replace(target_uri, "[\r\n]", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", record_type), line("WARC-Record-ID", record_id), line("WARC-Target-URI", uri),
        line("WARC-Concurrent-To", concurrent_to), line("WARC-Refers-To", refers_to), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest) if digest is not None else None),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body,
    )


def write(records: DataFrame, path: str) -> None:
    """Writes the text column of ``records`` as archives into the folder ``path``, which must be new."""
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": ARCHIVE_RECORDS}
    records.write.options(**options).text(path)


def _records(content: bytes, kinds: tuple[bytes, ...]) -> Iterator[tuple]:
    """Records of one archive, compressed as a whole, record by record, or not at all."""
    stream = io.BytesIO(content)
    source = io.BufferedReader(gzip.GzipFile(fileobj=stream)) if content[:2] == b"\x1f\x8b" else stream
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        fields, length = [None] * 6, 0
        while line := source.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            name, value = name.strip().lower(), value.strip()
            if name in _FIELDS:
                fields[_FIELDS[name]] = value.decode("utf-8", "replace")
            elif name == b"content-length":
                length = int(value)
        if (fields[1] or "").encode() in kinds:
            yield *fields, source.read(length)
        else:
            source.seek(length, io.SEEK_CUR)


def read(spark: SparkSession, path: str, kinds: tuple[str, ...]) -> DataFrame:
    """All records of the given types in the archives of a folder; each archive is read by one task."""
    wanted = tuple(k.encode() for k in kinds)
    names = [x.split()[0] for x in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b.column(0):
                rows, size = [], 0
                for r in _records(content.as_py(), wanted):
                    rows.append(r)
                    size += len(r[6])
                    if size > 8 << 20:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        *texts, block = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in texts), pa.array(block, pa.binary())], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def assemble(captures: DataFrame, requests: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per response or revisit: ``capture``, a struct, and its ``requests`` and ``metadata``, arrays of structs.

    A record belongs to the capture that it names as concurrent or that names it, metadata also to the
    capture of the request that it names.  Records that lead to no capture are left out; captures
    without others have empty arrays.  Repeated records appear as often as they were written.
    """
    own = captures.select(F.col("record_id").alias("named"), F.col("record_id").alias("main"))
    reverse = captures.where("concurrent_to IS NOT NULL").select(F.col("concurrent_to").alias("named"), F.col("record_id").alias("main"))
    known = own.unionByName(reverse).groupBy("named").agg(F.min("main").alias("main"))

    def placed(rows: DataFrame, names: DataFrame) -> DataFrame:
        by_name = rows.join(names.withColumnRenamed("named", "concurrent_to"), "concurrent_to", "left")
        by_id = names.select(F.col("named").alias("record_id"), F.col("main").alias("_main"))
        return by_name.join(by_id, "record_id", "left").withColumn("main", F.coalesce("main", "_main")).drop("_main").where("main IS NOT NULL")

    def nested(rows: DataFrame, name: str) -> DataFrame:
        parts = F.struct("record_id", "target_uri", "block")
        return rows.groupBy("main").agg(F.sort_array(F.collect_list(parts)).alias(name))

    asked = placed(requests, known)
    with_requests = known.unionByName(asked.select(F.col("record_id").alias("named"), "main")).groupBy("named").agg(F.min("main").alias("main"))
    out = captures.select(F.struct(*captures.columns).alias("capture"), F.col("record_id").alias("main"))
    for name, rows in (("requests", nested(asked, "requests")), ("metadata", nested(placed(metadata, with_requests), "metadata"))):
        out = out.join(rows, "main", "left").withColumn(name, F.coalesce(name, F.array()))
    return out.drop("main")

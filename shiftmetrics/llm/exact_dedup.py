"""Exact deduplication of landed documents as a stateful stream.

Files are read once each, as they land. What the stream remembers of every
distinct text lies in a RocksDB state store on disk and never expires: the digest
of its normalised form, how many rows have it, and the id and place (file and
row) of the one to keep. Texts themselves aren't remembered; where a digest is hit
again, the texts are read back and compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.llm.staging import staged
from shiftmetrics.llm.text import SPACES
from shiftmetrics.session import new_run_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would each reserve megabytes of disk ahead.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Files that one batch of the stream takes at most.
BATCH_FILES = 10_000
# Hex digits of the digest that texts are remembered by.
DIGITS = 64
# Digests hit again that are sent to every task at most (about 50 bytes each); beyond, texts are shuffled to them.
MAX_BROADCAST_HITS = 1_000_000


def normalised(text: Column) -> Column:
    """The text without spaces and the control characters from tab to carriage return; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def _located(docs: DataFrame, digits: int) -> DataFrame:
    """Rows with their normalised text, its digest and the order in which they would be kept."""
    body = normalised(F.col("text"))
    return docs.select(
        "doc_id", body.alias("body"), F.sha2(body, 256).alias("text_sha256"), F.substring(F.sha2(body, 256), 1, digits).alias("digest"),
        F.struct((-F.char_length(F.coalesce("text", F.lit("")))).alias("shortness"), F.col("doc_id").isNull().alias("nameless"), "doc_id",
                 F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("rank"))


def remember(spark: SparkSession, path: str, state_dir: str, digits: int = DIGITS, batch_files: int = BATCH_FILES) -> DataFrame:
    """Take the Parquet files under ``path`` that the state in ``state_dir`` doesn't know yet.

    Returns the state: ``digest``, the number of rows as ``copies``, and the ``rank`` of the row to keep.
    A stopped run is resumed by the next one, which counts no file twice.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        # Braces make a pattern of the path; a stream reads folders and patterns, but no plain file.
        folder, name = path.rstrip("/").rsplit("/", 1)
        docs = (spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", batch_files)
                .parquet(f"{folder}/{{{name}}}"))
        known = _located(docs, digits).groupBy("digest").agg(F.count("*"), F.min("rank"))
        (known.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_dir)
         .trigger(availableNow=True).start().awaitTermination())
        state = spark.read.format("statestore").load(state_dir)
        return staged(state.select("key.digest", F.col("value.count").alias("copies"), F.col("value.min").alias("keep")), "known-texts")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _judged(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                       (F.col("rank") == F.col("keep")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, path: str, state_dir: str | None = None, digits: int = DIGITS,
                     batch_files: int = BATCH_FILES, max_broadcast: int = MAX_BROADCAST_HITS) -> DataFrame:
    """Group the documents of the Parquet files under ``path`` whose texts differ in white space only.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row. The row with
    the longest original text stays, then the one with the smallest id, one without an id last,
    then the first by file and row. Null and empty texts are equal. Of rows that share an id, one stays
    at most per text. Other columns are ignored.

    With a lasting ``state_dir``, a later call reads only newly landed files into the state, which then
    covers all files. Without one, the state serves this call alone.
    """
    state = remember(spark, path, state_dir or new_run_dir(spark, "known-texts"), digits, batch_files)
    rows = _located(spark.read.parquet(path), digits)
    # Compare the texts behind every digest that was hit again with the one that stays, found by its place.
    # Only distinct texts leave a task, so a text with very many copies travels once per task.
    place = lambda row: F.xxhash64(row["file"], row["row"])
    hits = staged(state.where("copies > 1").select(F.xxhash64("digest").alias("hit"), place(F.col("keep")).alias("place")), "digest-hits")
    if hits.count() <= max_broadcast:
        hits = F.broadcast(hits)
    texts = (rows.join(hits, F.xxhash64("digest") == F.col("hit")).groupBy("digest", "body")
             .agg(F.max(place(F.col("rank")) == F.col("place")).alias("same")))
    clashes = staged(texts.where("not same").select("digest").distinct(), "digest-clashes")
    if clashes.isEmpty():
        return _judged(rows.join(state, "digest"))
    # Different texts under one digest form groups of their own.
    exact = (rows.join(clashes, "digest", "left_semi").groupBy("digest", "body")
             .agg(F.count("*").alias("copies"), F.min("rank").alias("keep")))
    return (_judged(rows.join(state.join(clashes, "digest", "left_anti"), "digest"))
            .unionByName(_judged(rows.join(exact, ["digest", "body"]))))

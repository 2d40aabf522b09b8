"""Queries that run each operator on a directory of tables, as functions of ``(spark, data_dir)``.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. Where an operator's output is as large as its
input, the query returns sizes and digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.sql import is_in
from roadledger.llm.bpe import ID_BYTES, Tokenizer
from roadledger.llm.common.embeddings import to_fixed_point, is_finite
from roadledger.llm.common.samples import in_fold
from roadledger.llm.common.tables import stored
from roadledger.llm.embedding_dedup import find_embedding_duplicates
from roadledger.llm.language import train_identifier
from roadledger.llm.line_dedup import remove_duplicate_lines
from roadledger.llm.packing import (
    chunk_documents,
    estimate_num_groups,
    has_skewed_id,
    assign_chunks_to_sequences,
)
from roadledger.llm.pii.detector import default_detector
from roadledger.llm.pii.spans import BASE_KINDS
from roadledger.llm.simhash import find_simhash_duplicates
from roadledger.llm.top_k import top_k_search
from roadledger.llm.toxicity.classifier import REJECT_THRESHOLD, train_classifier
from roadledger.llm.warc.archives import PAGE_ID_FIELD, read_records, write_archives
from roadledger.llm.warc.transactions import assemble_captures
from roadledger.operators.joins import lookup_join
from roadledger.sources.scratch import new_scratch_path

# (number of folds, held-out fold). The held-out fold is used to evaluate a model on unseen documents.
LANGUAGE_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (3, 1)

SEARCH_SCALE = 1024
SEARCH_QUERY_STEP = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``labels`` outside the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *TOXICITY_HOLDOUT)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, using a model fit on the three training folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", *LANGUAGE_HOLDOUT)
    prediction = train_identifier(documents.filter(~is_held_out)).identify("text")
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by fixed-point inner product for each vector whose id is divisible by 100."""
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = finite_embeddings.selectExpr(
        "vec_id", f"{to_fixed_point('embedding', SEARCH_SCALE)} AS vector"
    )
    queries = vectors.filter(f"vec_id % {SEARCH_QUERY_STEP} = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_search(queries, vectors, k=10)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its duplicate group and its keep flag."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label, using a model fit on the training labels."""
    documents = read_table(spark, data_dir, "documents")
    score = train_classifier(documents, training_labels(spark, data_dir)).score("text")
    scored = documents.select(
        "doc_id",
        in_fold("doc_id", *TOXICITY_HOLDOUT).alias("held_out"),
        score.alias("score"),
    )
    return scored.selectExpr("*", f"int(score >= {REJECT_THRESHOLD}D) AS predicted")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII count per base kind, the SHA-256 of its base spans, and all its spans as a string."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = read_table(spark, data_dir, "documents").select(
        "doc_id", default_detector().spans("text").alias("found")
    )
    base_spans_expr = f"filter(found, span -> {is_in('span.kind', BASE_KINDS)})"
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({serialize_spans(base_spans_expr)}, 256) AS base_sha256",
        f"{serialize_spans('found')} AS spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC and return each payload's size and digest, plus the original page for revisits."""
    archive_path = new_scratch_path(spark, "archive")
    write_archives(read_table(spark, data_dir, "pages"), archive_path)
    captures = assemble_captures(read_records(spark, archive_path, keep_payloads=False))
    pages = stored(
        captures.selectExpr(
            f"bigint(get(metadata, 0).block_fields['{PAGE_ID_FIELD}']) AS page_id",
            "coalesce(response.refers_to, capture_id) AS payload_record",
            "response.record_type",
            "response.payload_bytes",
            "response.payload_digest",
            "target_uri",
            "request.http_line AS request_line",
        )
    )
    payloads = pages.filter("record_type = 'response'").selectExpr(
        "payload_record", "page_id AS original", "payload_bytes", "payload_digest"
    )
    resolved = lookup_join(
        pages.drop("payload_bytes", "payload_digest"),
        payloads,
        "payload_record",
        spread_by="page_id",
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original, NULL) AS refers_to",
        "target_uri",
        "request_line",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicates of earlier lines, along with the removed line numbers."""
    deduplicated = remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr("*", "bigint(size(removed_lines)) AS n_removed")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenized = read_table(spark, data_dir, "documents").select(
        "doc_id", Tokenizer(spark).round_trip("text").alias("trip")
    )
    return tokenized.selectExpr(
        "doc_id",
        f"length(trip.ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and the CRC-32 of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(documents, Tokenizer(spark))
    chunk_checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks_to_sequences(
        chunk_checksums,
        estimate_num_groups(documents),
        by_position=has_skewed_id(documents),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = find_simhash_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )

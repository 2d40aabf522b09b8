"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. Every stage except the last preserves its input columns, whatever their names, and
every stage returns an empty DataFrame for empty input. Texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.bpe import Tokenizer
from roadledger.llm.common.tables import stored
from roadledger.llm.line_dedup import remove_duplicate_lines
from roadledger.llm.packing import pack_documents
from roadledger.llm.pii.detector import default_detector
from roadledger.llm.queries import read_table, training_labels
from roadledger.llm.simhash import drop_near_duplicates
from roadledger.llm.toxicity.classifier import train_classifier
from roadledger.session import build_session
from roadledger.sources.scratch import scratch_scope


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table; a no-op without labels.

    Null text is scored as an empty string, and duplicate rows get the same result.
    """
    return train_classifier(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result.

    Documents that were already null or blank are kept. Duplicate rows count as one document, and null ids sort first.
    """
    deduplicated_df = remove_duplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    updates_df = deduplicated_df.selectExpr(
        "original", "IF(size(removed_lines) > 0, text, NULL) AS new_text"
    )
    return _apply_text_updates(
        updates_df.filter(r"new_text IS NULL OR new_text RLIKE '\\S'")
    )


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates.

    Null and blank texts form one cluster. Duplicates of a retained row are kept, as are rows with a null id.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``. No rows are dropped, and null text stays null."""
    return _apply_text_updates(
        docs.select(
            F.struct("*").alias("original"),
            default_detector().redact("text").alias("new_text"),
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its token ids, their CRC-32 and its position.

    Null or empty text yields one chunk containing only the separator. Duplicate rows are each packed.
    """
    return pack_documents(docs, Tokenizer(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_similar_documents),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and remove its intermediate tables afterwards."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "folder", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, options.folder).write.parquet(options.output)


def _apply_text_updates(df: DataFrame) -> DataFrame:
    """Flatten the ``original`` struct, updating ``text`` and ``n_chars`` where ``new_text`` is not null."""
    updates = {"text": F.col("new_text"), "n_chars": F.length("new_text")}
    columns = [
        (
            F.coalesce(
                updates[field.name].cast(field.dataType), df["original"][field.name]
            )
            if field.name in updates
            else df["original"][field.name]
        )
        for field in df.schema["original"].dataType
    ]
    return df.select(*columns).toDF(*df.schema["original"].dataType.names)


if __name__ == "__main__":
    main()

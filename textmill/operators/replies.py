"""Parse logged model replies into text, elements and status updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.replies import (
    concat_element_text,
    encode_payload,
    first_prediction,
    parse_reply,
    extract_elements,
)
from textmill.functions.status import upload_outcome
from textmill.operators.keyed import get_latest_per_key


def speech_payloads(recordings: DataFrame) -> DataFrame:
    """Replace ``content`` with the base64 ``payload`` that a remote speech model expects."""
    encoded = recordings.withColumn("payload", encode_payload("content")).drop(
        "content"
    )
    return encoded.withColumn("payload_length", F.octet_length("payload"))


def extract_tree_texts(parser_replies: DataFrame) -> DataFrame:
    """Return each parse tree's text and element count (null if it has no elements array)."""
    return parser_replies.withColumn(
        "elements", extract_elements(parse_reply("tree"))
    ).select(
        "reply_id",
        "document_id",
        F.array_size("elements").alias("element_count"),
        concat_element_text("elements").alias("parsed_content"),
    )


def explode_tree_elements(parser_replies: DataFrame) -> DataFrame:
    """Explode each parse tree into one row per element, numbered from 1 in reading order."""
    # Explode the expression directly. With a named column, Spark would add an empty-array filter
    # that parses each tree again.
    exploded = F.posexplode(extract_elements(parse_reply("tree"))).alias(
        "index", "element"
    )
    return parser_replies.select("reply_id", "document_id", exploded).select(
        "reply_id",
        (F.col("index") + 1).alias("element_number"),
        "document_id",
        F.col("element.type").alias("element_type"),
        F.col("element.content").alias("element_text"),
    )


def parse_speech_outcomes(speech_replies: DataFrame) -> DataFrame:
    """Return one status update per speech reply, with its error if any, else its transcript."""
    outcome_columns = upload_outcome(first_prediction(parse_reply("response")), "error")
    return speech_replies.withColumns(outcome_columns).select(
        "reply_id", "document_id", *outcome_columns
    )


def get_latest_reply_outcomes(
    parser_replies: DataFrame, speech_replies: DataFrame
) -> DataFrame:
    """Return one status update per document, based on its latest reply.

    Speech replies take precedence when timestamps tie. Replies are deduplicated first, so
    superseded ones are never parsed.
    """
    parser_df = parser_replies.withColumnRenamed("tree", "body").withColumn(
        "spoken", F.lit(False)
    )
    speech_df = speech_replies.withColumnRenamed("response", "body").withColumn(
        "spoken", F.lit(True)
    )
    replies = speech_df.unionByName(parser_df, allowMissingColumns=True)
    latest = get_latest_per_key(
        replies, ["document_id"], ["replied_at", "spoken", "reply_id"]
    )
    transcript = F.when(F.col("spoken"), first_prediction("reply"))
    outcome_columns = upload_outcome(
        transcript.otherwise(concat_element_text(extract_elements("reply"))), "error"
    )
    parsed = latest.withColumn("reply", parse_reply("body"))
    return parsed.withColumns(outcome_columns).select("document_id", *outcome_columns)

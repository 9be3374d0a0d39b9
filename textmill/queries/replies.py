"""Queries on the logged responses from the document parser and the speech model."""

from pyspark.sql import DataFrame, SparkSession

from textmill.operators.replies import (
    explode_tree_elements,
    parse_speech_outcomes,
    extract_tree_texts,
)
from textmill.plans.outcomes import record_replies
from textmill.queries.sql_parts import apply_outcomes_sql
from textmill.sources.export import ExportReader


def _json_array_sql(column: str, json_path: str) -> str:
    json_expr = f"TRY_CAST({column} AS JSON)"
    elements_expr = f"json_extract({json_expr}, '{json_path}[*]')"
    return f"CASE WHEN json_type({json_expr}, '{json_path}') = 'ARRAY' THEN {elements_expr} END"


TREES = f"""(
    SELECT *, {_json_array_sql("tree", "$.document.elements")} AS elements FROM parser_replies
)"""


def parse_tree_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the elements of each parse tree into a single string."""
    return extract_tree_texts(ExportReader(spark, data_dir).table("parser_replies"))


TREE_TEXT_SQL = f"""
SELECT reply_id, document_id, len(elements)::INT AS element_count,
       coalesce(array_to_string([json_extract_string(e, '$.content') FOR e IN elements],
                                E'\\n\\n'), '') AS parsed_content
FROM {TREES}
"""


def parse_tree_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parse trees into one row per element, so titles, tables and figures can be queried."""
    return explode_tree_elements(ExportReader(spark, data_dir).table("parser_replies"))


TREE_ELEMENTS_SQL = f"""
SELECT reply_id, number::INT AS element_number, document_id,
       json_extract_string(element, '$.type') AS element_type,
       json_extract_string(element, '$.content') AS element_text
FROM (SELECT reply_id, document_id, unnest(elements) AS element,
             generate_subscripts(elements, 1) AS number
      FROM {TREES})
"""


def speech_reply_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each speech model response into a status update with its transcript or error."""
    return parse_speech_outcomes(ExportReader(spark, data_dir).table("speech_replies"))


SPEECH_TEXT_SQL = f"""
SELECT reply_id, document_id, if(error IS NULL, 'completed', 'error') AS parse_status,
       coalesce(CASE WHEN error IS NULL THEN json_extract_string(predictions[1], '$') END, '')
           AS parsed_content,
       coalesce(error, '') AS parse_metadata
FROM (SELECT *, {_json_array_sql("response", "$.predictions")} AS predictions FROM speech_replies)
"""


def record_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each document's latest model response and return the document table."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    record_replies(
        store, export.table("parser_replies"), export.table("speech_replies")
    )
    return store.documents.read()


RECORDED_REPLIES_SQL = apply_outcomes_sql(f"""(
    SELECT * FROM (
        SELECT t.*, replied_at, true AS spoken
        FROM ({SPEECH_TEXT_SQL}) t JOIN speech_replies USING (reply_id)
        UNION ALL
        SELECT reply_id, t.document_id, 'completed', parsed_content, '', replied_at, false
        FROM ({TREE_TEXT_SQL}) t JOIN parser_replies USING (reply_id))
    QUALIFY row_number() OVER (
        PARTITION BY document_id ORDER BY replied_at DESC, spoken DESC, reply_id DESC) = 1
)""")

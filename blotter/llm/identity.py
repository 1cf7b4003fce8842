"""Join key that identifies a document after its text column has been dropped."""

from pyspark.sql import Column
from pyspark.sql.functions import struct, xxhash64

from blotter.functions.text import column_named


def document_key(id_col: str, text_col: str) -> Column:
    """Build the `key` column for joining results back to documents, even if ids are null or shared by different texts.

    Keys sort by id, with null ids last.
    """
    doc_id = column_named(id_col)
    text_hash = xxhash64(column_named(text_col))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        text_hash.alias("text_hash"),
    ).alias("key")

"""Prepares a text corpus for training, stage by stage.

Each stage takes the documents that its predecessor kept and the folder of the
landed tables; its result is written as Parquet and read again for the next.
All stages but the last return the columns of their documents, whatever these
are called.  Repeated rows are documents of their own until near duplicates go.
"""

from __future__ import annotations

import functools
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.mixing import mixed_documents
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.own_columns import with_own_columns
from shelfwise.llm.packing import default_tokenizer, pack_documents
from shelfwise.llm.surrogates import replace_personal_data
from shelfwise.llm.toxicity import drop_toxic
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go.  Null and empty texts stay, and all documents where ``labels`` tell nothing."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates one document stays.  Texts without words all stay."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str, key: str | None = None) -> DataFrame:
    """Personal data give way to surrogates; ``n_chars`` follows the new text.

    Surrogates follow from ``key``, by default a new secret one, so that nobody
    can find the originals by trying names.  Null texts stay null.
    """
    hidden = with_own_columns(docs, ["replaced"], lambda d: replace_personal_data(d, key or secrets.token_hex(16)))
    return hidden.withColumn("n_chars", F.coalesce(F.char_length("text"), "n_chars")) if "n_chars" in docs.columns else hidden


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources are sampled to their target weights; a document may occur up to three times."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are tokenized and packed into training sequences; a null text counts as empty.

    A row is a piece of a document with its token ``ids``, its ``sequence_id``
    and its ``offset`` there.
    """
    return pack_documents(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_copy),
    ("personal data", hide_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces with their token ids.

    With the same ``key``, personal data get the same surrogates in every run.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        if stage is hide_personal_data:
            stage = functools.partial(stage, key=key)
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

"""The document schema and row-packing helpers shared by the operators.

A document table has an integer ``doc_id`` and a string ``text``. Both may be null or duplicated.
Operators identify a document by the composite ``KEY``: its id, plus a text hash that distinguishes
different texts with the same id. Documents are ordered by that key, with null ids last. Rows with
the same id and text are the same document and get the same result.

Other columns are packed into a single struct to avoid name collisions with an operator's columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.plans.settings import session_settings
from citelapse.plans.workspace import materialize

KEY = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant long"
MISSING_ID = 2**63 - 1


def to_utf8_bytes(text: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def valid_text(text: str = "text") -> Column:
    """Replace nulls in a text column with the empty string, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text), F.lit("")))


def row_struct() -> Column:
    """Pack all columns into a struct named ``row``."""
    return F.struct("*").alias("row")


def row_hash(seed: int = 0) -> Column:
    """Hash the ``row`` struct, regardless of its field types."""
    return F.xxhash64(F.lit(seed), F.col("row").cast("string"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(*KEY, row)`` for each row of ``docs``."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID)).alias("doc"),
        F.xxhash64(to_utf8_bytes()).alias("variant"),
        row_struct(),
    )


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Return ``(*KEY, data)`` for each row of ``docs``, where ``data`` is the text as bytes."""
    return to_keyed_rows(docs).select(*KEY, to_utf8_bytes("row.text").alias("data"))


def unpack_row(df: DataFrame, **added: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``added``, replacing columns with the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in added.items()),
    )


def unpack_row_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct, replacing ``text`` and recomputing ``n_chars`` if present."""
    df = df.select("row", text.alias("text"))
    replacements = {"text": F.col("text"), "n_chars": F.length("text")}
    return df.select(
        *(
            (
                replacements[field.name].cast(field.dataType).alias(field.name)
                if field.name in replacements
                else F.col("row")[field.name].alias(field.name)
            )
            for field in df.schema["row"].dataType
        )
    )


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared workspace and clean up the shuffle files that produced it.

    Spark would otherwise keep them until garbage collection, so a job's disk usage would be the sum
    of all its steps rather than that of its largest step.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(df.sparkSession, cleanup_conf):
        return materialize(df)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training examples ``(doc_id, label, text)`` by hashing the id.

    ``labels`` holds ``(doc_id, label)``. Labels other than 0 and 1, null ids and blank texts are
    ignored. Rows are deduplicated by id, keeping the maximum label and the minimum text.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    (n_ids,) = valid_labels.agg(F.approx_count_distinct("doc_id")).first()
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter to about twice the required number of ids to keep the sort small.
    sampled_labels = (
        valid_labels.filter(hash_fraction * n_ids <= 2 * max_rows)
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(hash_fraction, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(F.when(F.col("text").rlike(r"\S"), F.col("text"))).alias("text"))
        .filter(F.col("text").isNotNull())
    )

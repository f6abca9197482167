"""What the corpus operators share: table reads, batch sizes, the label split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Bytes of UTF-8 text as word matching sees them: A-Z in lower case, digits, a-z and all beyond ASCII kept, the rest blank.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Rows handed to Python at once; texts can be long, so batches stay small.
BATCH_ROWS = 500


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder; Python batches of the session stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet (names compare without case)."""
    taken, name = {c.lower() for c in df.columns}, stem
    while name.lower() in taken:
        name += "_"
    return name


def plain_words(text: str | None) -> list[bytes]:
    """The text's runs of letters, digits and characters beyond ASCII, only A-Z lower-cased; none for null."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()

"""Read the tables in a corpus directory and assign documents to deterministic folds.

| Table | Columns that the operators read |
| --- | --- |
| `documents` | `doc_id`, `text` |
| `labels` | `doc_id`, `quality` (0 or 1) |
| `benchmark` | `item_id`, `text` |
| `conversations` | `conv_id`, `turn`, `role`, `text` |
| `embeddings` | `vec_id`, `embedding` |
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.sources.tables import table_path


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory, including any extra columns."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for `crc32(string(doc_id)) % n_folds == fold`. Rows with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)

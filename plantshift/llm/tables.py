"""The input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from plantshift.sources.tables import find_table, require_columns

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, all_columns: bool = False
) -> DataFrame:
    """Read a corpus table and validate its required columns. Other columns are kept only with ``all_columns``."""
    df = spark.read.parquet(str(find_table(spark, data_dir, table)))
    require_columns(df.columns, TABLE_COLUMNS[table], table)
    return df if all_columns else df.select(*TABLE_COLUMNS[table])

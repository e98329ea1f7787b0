"""Read a corpus from a dataset folder that stores each table as `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.training import is_held_out

VOCABULARY = "word_bpe_49k.json"


@dataclass(frozen=True)
class Corpus:
    """Lazy access to `documents`, `labels`, `benchmark`, `pages` and `embeddings`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read all columns of a table stored as a single Parquet file or a folder of files."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def texts(self) -> DataFrame:
        """The `doc_id` and `text` of every document."""
        return self.table("documents").select("doc_id", "text")

    @property
    def training_labels(self) -> DataFrame:
        """The labels in the training split, excluding held-out rows."""
        return self.table("labels").filter(~is_held_out())

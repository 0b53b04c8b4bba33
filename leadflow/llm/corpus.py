"""Access to a directory of corpus tables, and to the models and tokenizers used by the standard jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from leadflow.llm.bpe import RankedVocabulary
from leadflow.llm.documents import sample_labelled_documents
from leadflow.llm.quality import NgramRatio
from leadflow.llm.random_forest import RandomForest
from leadflow.llm.secret_scan import fit_secret_forest
from leadflow.llm.starter_findings import generate_synthetic_findings
from leadflow.llm.tokens import LibraryEncoder, read_vocabulary
from leadflow.llm.toxicity import ToxicityModel
from leadflow.session import prepare
from leadflow.storage import Location

# End-of-document token ID, appended to every document in a packed sequence.
END_ID = 1
_MIN_TASK_BYTES = 1 << 20


class Corpus:
    """The ``documents``, ``labels`` and ``embeddings`` tables, each stored as a ``<name>.parquet`` file or directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
    ):
        self._spark = prepare(spark)
        self._folder = Location(spark, data_dir)
        self._tokenizer_dir = tokenizer_dir

    def read(self, name: str) -> DataFrame:
        """Read a table. A large single file is repartitioned, since it may be one row group read by only one task."""
        location = self._folder / f"{name}.parquet"
        df = self._spark.read.parquet(location.path)
        num_tasks = location.size() // _MIN_TASK_BYTES if location.is_file() else 0
        return (
            df.repartition(min(num_tasks, self._spark.sparkContext.defaultParallelism))
            if num_tasks > 1
            else df
        )

    def quality_model(
        self, raw_documents: DataFrame, max_trusted: int = 20_000
    ) -> NgramRatio:
        """Fit a model contrasting all ``raw_documents`` with up to ``max_trusted`` corpus documents with ``quality = 1``."""
        trusted_labels = self.read("labels").where("quality = 1")
        return NgramRatio.fit(
            sample_labelled_documents(
                self.read("documents"), trusted_labels, "quality", max_trusted
            ),
            raw_documents,
        )

    def toxicity_model(
        self, train_filter: Column, max_labelled: int = 20_000
    ) -> ToxicityModel:
        """Fit a toxicity model on up to ``max_labelled`` documents whose ``labels`` rows match ``train_filter``."""
        labels = self.read("labels").where(train_filter)
        return ToxicityModel.fit(
            sample_labelled_documents(
                self.read("documents"), labels, "toxic", max_labelled
            )
        )

    def secret_forest(self) -> RandomForest:
        """Fit the secret classifier on the reviewed ``findings`` table if it exists, otherwise on synthetic findings."""
        has_findings = (self._folder / "findings.parquet").exists()
        return fit_secret_forest(
            self.read("findings")
            if has_findings
            else generate_synthetic_findings(self._spark)
        )

    def packing_encoder(self) -> LibraryEncoder:
        return LibraryEncoder(
            read_vocabulary(self._spark, "byte_bpe_50k.json", self._tokenizer_dir)
        )

    def multilingual_vocabulary(self) -> RankedVocabulary:
        return RankedVocabulary(
            read_vocabulary(
                self._spark, "byte_bpe_multi_50k.tiktoken", self._tokenizer_dir
            )
        )

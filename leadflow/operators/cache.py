"""A persistent cache of model replies, so each distinct prompt is billed only once."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import digest
from leadflow.models.base import Model
from leadflow.operators.inference import predict, repartition_for_inference
from leadflow.operators.joins import lookup_join
from leadflow.sources.outputs import AppendTable
from leadflow.statuses import OK
from leadflow.storage import Location, pinned, unique_name


class ReplyCache:
    """Cache of one model's replies, keyed by the SHA-256 hash of the prompt.

    Each combination of model ID, system prompt and token limit gets its own table under the same
    folder. Failed calls are not cached, so the next run retries them.
    """

    def __init__(self, folder: Location, model: Model):
        model_key = json.dumps([model.model_id, model.system, model.max_output_tokens])
        self._model = model
        self._table = AppendTable(
            folder / hashlib.sha256(model_key.encode()).hexdigest()[:16],
            "prompt_hash string, reply string",
        )

    def entries(self) -> DataFrame:
        """Return one row per ``prompt_hash``, deterministically deduplicating entries from concurrent runs."""
        first_entry = F.min(F.struct("delivery", "reply"))
        return (
            self._table.read()
            .groupBy("prompt_hash")
            .agg(first_entry.alias("first"))
            .select("prompt_hash", "first.*")
        )

    def predict(self, df: DataFrame, prompt: Column) -> DataFrame:
        """Add ``prompt_hash``, ``reply`` and ``from_cache``, calling the model only for cache misses.

        All three are null for a null prompt. ``reply`` is also null if the call failed.
        """
        hashed_df = pinned(
            df.withColumn("_prompt", prompt).withColumn(
                "prompt_hash", digest("_prompt")
            )
        )
        prompts_df = hashed_df.select("prompt_hash", "_prompt").dropna().distinct()
        cache_misses_df = pinned(
            prompts_df.join(self._table.read(), "prompt_hash", "left_anti")
        )
        cache_misses_df = repartition_for_inference(
            cache_misses_df, self._model, "prompt_hash"
        )
        replies_df = predict(cache_misses_df, self._model, F.col("_prompt")).where(
            F.col("status") == OK
        )
        run_id = f"{len(self._table.deliveries()):08d}-{unique_name()}"
        self._table.append(replies_df.select("prompt_hash", "reply"), run_id)
        from_cache = F.when(
            F.isnotnull("prompt_hash"), (F.col("delivery") != run_id).eqNullSafe(True)
        )
        return (
            lookup_join(hashed_df, self.entries(), "prompt_hash")
            .withColumn("from_cache", from_cache)
            .drop("_prompt", "delivery")
        )

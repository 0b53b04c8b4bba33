"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  two words    apart\n\n",
    "Ünï 𝒳😀 é 　 漢字。 \x00\x1c\x85 it's they'll 12 345 <|endoftext|>",
    "#*$%&|<> a\r\na\r\na\n \n \na",
]


class TextGenerator(random.Random):
    """Generates text from a vocabulary of 5,000 synthetic words with a skewed frequency distribution."""

    def words(self, count: int) -> list[str]:
        syllables = ["ba", "ko", "mi", "ren", "tu", "sal", "é", "ion", "dro", "ve"]
        word_ids = (int(5000 ** self.random()) for _ in range(count))
        return [
            "".join(syllables[int(digit)] for digit in str(word_id))
            for word_id in word_ids
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, edit_count: int) -> str:
        words = text.split(" ")
        for _ in range(edit_count):
            index = self.randrange(len(words))
            words[index : index + self.randint(0, 1)] = [
                f"x{self.getrandbits(30)}"
            ] * self.randint(0, 1)
        return " ".join(words)

    def patchwork(self, count: int) -> list[str]:
        """Generate texts with shared passages at varying offsets, internal repetition, and exact or near duplicates."""
        passages = [self.words(70) for _ in range(4)]
        texts = []
        for _ in range(count):
            parts = [
                self.words(self.randint(0, 25)),
                self.words(self.randint(1, 9)) * self.choice([1, 1, 2, 30]),
            ]
            parts += [
                self.choice(passages)[self.randint(0, 25) : self.randint(30, 70)]
                for _ in range(2)
            ]
            new_text = "".join(
                word + self.choice([" "] * 60 + ["\n", "\t "])
                for part in self.sample(parts, 3)
                for word in part
            )
            texts.append(
                self.edited(self.choice(texts), self.randint(0, 2))
                if texts and self.random() < 0.2
                else new_text
            )
        return texts


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def add_placeholder_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(columns, F.lit("own")))


def read_documents(data_dir: str) -> list[tuple[int, str]]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in df.select("doc_id", *columns).collect()
    }


def sort_rows(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)

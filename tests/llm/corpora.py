"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er an ing ou st ly wh ea nd".split(),
    "de": "sch ei ü keit ung ch tz ä pf ge".split(),
    "fr": "eau é oi ç ment eux è qu ai ier".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00\x00",
    "no break É É",
    "🙂 日本語 🙂",
    "A a\x0bA\x0ca",
]


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def raw_bytes_as_string(content: bytes) -> Column:
    """Cast raw bytes to a string column, even if they are not valid UTF-8."""
    return F.lit(content).cast("string")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

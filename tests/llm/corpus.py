"""Small test corpora and helpers. All texts and languages are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support.rows import make_df
from tillhouse.llm.support.encoder import get_tokenizer_path

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra", "su", "ne", "ko", "ya"],
    "bb": ["sch", "ung", "ber", "ei", "ach", "üt", "en", "keit"],
    "cc": ["ство", "ни", "про", "ов", "за", "ель", "ка", "ый"],
}

# Null, empty and blank texts, duplicate rows, a duplicate id, null ids, and one very long word.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (-4, "Twice the same ROW"),
    (-4, "Twice the same ROW"),
    (-5, "one id"),
    (-5, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (-6, "It's 12:30 <|endoftext|> naïve  中文 😀\0\N{NO-BREAK SPACE}end\n\n"),
    (-7, "x" * 3000),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size source_size target positions document key before count hash version node copies row rows "
    "score start length offset ids label shard draw block rank kept tokens n_tokens text_hash _salt"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_long_text(lang: str = "aa") -> str:
    """Generate a text that exceeds the block size used by tasks."""
    return f"{generate_text(random.Random(0), 5000, lang)}\n" * 80


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra_schema: str = "",
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and `extra_schema`, plus columns operators must ignore."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_conflicting_columns(make_df(spark, schema, rows, partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns."""
    missing_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("?")))


def library_ids(name: str, text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text with the `tokenizers` library."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def tokenizer(name: str) -> Tokenizer:
    """Load the named tokenizer file with the `tokenizers` library."""
    return Tokenizer.from_file(get_tokenizer_path(name))


def find_component_ids(adjacency: Mapping[int, Iterable[int]]) -> dict[int, int]:
    """Map each node to the minimum node id in its connected component."""
    component_ids: dict[int, int] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(adjacency[node])
    return component_ids

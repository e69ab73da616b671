"""Small test corpora. All words, insults and quality defects are synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ta ri vo pe da an er ul is om th ber gen sch qui".split()
_WORDS = [
    "".join(random.Random(i).choices(_SYLLABLES, k=1 + i % 4)) for i in range(3000)
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_WORDS) + 1)]

EDGE_CASE_TEXTS = [
    *(None, "", " ", " \t\n\v\f\r", "one", "One TWO", "a b c", "a b c\x1cd e\u0085f g"),
    *(
        "ÉCOLE école İ ß 😀 𝒳",
        "nul\0inside a text",
        "你好。世界！",
        "a  \n\n b   c 　d  ",
    ),
    *(
        "it's 'tis 3.14, x.y,z... we'll",
        "end\n\n<|endoftext|>  start",
        "x\r\nx\r\nx\nx\n\n \n \n",
    ),
]


def random_sentence(rng: random.Random) -> str:
    return (
        " ".join(rng.choices(_WORDS, _FREQUENCIES, k=rng.randint(4, 14))).capitalize()
        + "."
    )


def prose(seed: int, sentences: int = 20) -> str:
    rng = random.Random(seed)
    return "".join(
        random_sentence(rng) + rng.choice("   \n") for _ in range(sentences)
    ).strip()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "a.b")})


def reference_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

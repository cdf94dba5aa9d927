"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu é ñ ß".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's, they'RE   done.\n\n  Next:  x　 y  z\x1c \x85 end ",
    "a  <|endoftext|>b<|startoftext|> <|endoftext|><|endoftext",
    "é ́x ΟΔΟΣ. İstanbul, ǅ 日本語のテキスト 🙂👩‍👩‍👧 \x00\x7f 12,345.6",
    "a" * 1001 + " " * 77 + "ab" * 300 + "." * 90,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of random words. Different seeds share no long passages."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        parts.append("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))))
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0])
    return "".join(parts[:-1]) + "."


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with unusual and very long texts, null and duplicate ids, and duplicate rows."""
    duplicate_row = (20, generate_text(20, 120))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (21, generate_text(21, 90)),
        (21, generate_text(22, 90)),
        (None, generate_text(23, 90)),
        (None, None),
        (-(2**63), generate_text(24, 30)),
        (2**63 - 1, generate_text(25, 40_000)),
    ]


def frame(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output or intermediate columns, plus one with a dotted name."""
    conflicting_names = {"row", "row_hash", "start", "node", "odd.name", *names}
    return documents.selectExpr(
        "*", *[f"'theirs' AS `{name}`" for name in sorted(conflicting_names)]
    )

"""Small test corpora covering edge cases. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = "row hash word bits digest serial row_key keeper score label target fingerprint _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "two words",
    "ÉCOLE école STRASSE straße İstanbul ΣΟΦΟΣ",
    "no\xa0break\u2003spaces\u0085here",
    "\x00nul\x00\x00 bytes\x00",
    "漢字かな交じり文です。" * 40,
    "🙂👩‍👩‍👧 e\u0301 \ufffd \U0010ffff",
    "▁marks ▁▁of▁ spaces▁",
    "<s>special</s> <unk> <0x41> <|endoftext|> strings",
    "  leading and trailing   ",
    "12345 67.89 --- ### !!!",
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random lowercase words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po de wu".split()
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with edge-case texts and IDs.

    Covers unusual and long texts, duplicates, shared passages, and null and duplicate IDs.
    """
    passage = random_text(1, 70)
    long_text = random_text(2, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:8],
        long_text,
        long_text[:30_000] + " changed " + long_text[30_000:],
        "a" * 3000,
        "ab " * 700,
        "\x00" * 450,
        passage.upper(),
        f"{passage} between {passage}",
        *[random_text(3, 60)] * 25,
        *(
            f"{random_text(100 + n, n)} {passage}\n{random_text(200 + n, 30 - n)}"
            for n in range(30)
        ),
        *(random_text(300 + n, 10 * n) for n in range(20)),
    ]
    ids = random.Random(0).sample(range(-50, 500), len(texts))
    return [
        *zip(ids, texts, strict=True),
        *[(1000, random_text(4, 50))] * 3,
        (1001, random_text(5, 50)),
        (1001, random_text(6, 50)),
        (None, passage),
        (None, random_text(7, 50)),
        (None, None),
        (2**63 - 1, random_text(6, 50)),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id LONG, text STRING").coalesce(3)
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_COLUMNS, "a.b"))
    )

"""Synthetic texts and DataFrame helpers shared by the corpus tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "result",
    "row",
    "key",
    "count",
    "position",
    "score",
    "fingerprint",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "it's  they'll 'd ''s we'Ve x'rest'",
    "tail spaces   ",
    "no break   wide　\u0085x \x1c\x1fy",
    "café é 日本語 \U0001f642\U0001f643 ١٢٣ ½",
    "nul\x00inside\x00",
    "before <|endoftext|> after<|endoftext|><|endoftext|>'s <|endoftext",
    "|> a" + "a" * 999 + " " * 300 + "=" * 777,
    "same row",
    "same row",
]

# Synthetic syllables keyed by real language codes. Related languages share most syllables.
LANGUAGES = {
    "da": "hed ing ske lig af øj",
    "no": "hed ing ske lig av øy",
    "sv": "hed ing ske lig och ä",
    "es": "ci do que ra ón ñ",
    "pt": "ci do que ra ão nh",
    "xx": "да ко ли мы не ту",
}


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ne ru ta vo shi pel dan or is"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    parts = []
    for _ in range(num_words):
        parts.append("".join(rng.choices(syllable_list, k=rng.randint(1, 4))))
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(parts[:-1]) + "."


def make_documents_df(spark, texts, num_partitions: int = 2):
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(
        num_partitions
    )


def with_conflicting_columns(docs_df):
    """Add columns whose names collide with those used by the operators."""
    return docs_df.selectExpr(
        "*", *[f"map('mine', 1) as `{name}`" for name in CONFLICTING_COLUMNS]
    )


def sort_by_doc_id(df) -> list:
    """Collect the rows and sort them by ``doc_id``, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))

"""Synthetic documents for the tests."""

import os
import random
import re

from tokenizers import Tokenizer

from starmart.llm.tokenizing import tokenizer_path
from tests.frames import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tthree",
    "ÉTÉ été Straße 日本語 🙂\u00a0🙂 e\u0301 \u0301 \u2003 x\u0085y \x00 \x1c a\x00",
    "line\nline\n\n \n \nline\r\nline",
    "it's we'll <|endoftext|> a<|endoftext|>b < > x< >y 1.5% end.  \n\n  Next ",
    "x" * 5000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = [
    "size",
    "score",
    "count",
    "row",
    "judgement",
    "statistics",
    "span",
    "bucket",
    "length",
    "kept",
    "a.b",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def generate_prose(seed, num_words=80):
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word(position):
        synthetic_word = "".join(
            rng.choices(
                ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo"], k=rng.randint(1, 4)
            )
        )
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if position % 4 == 0
            else synthetic_word
        )
        return word + "." if position % 12 == 11 else word

    return " ".join(map(generate_word, range(num_words)))


def perturb_text(text, num_edits, seed):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark, texts, sources=None):
    """Create a documents DataFrame from a list of texts or a dict of texts keyed by document ID."""
    texts_by_id = texts if isinstance(texts, dict) else dict(enumerate(texts))
    sources = sources or ["web"] * len(texts_by_id)
    rows = [
        (id_, text, "en", source, len(text or ""))
        for (id_, text), source in zip(texts_by_id.items(), sources)
    ]
    return create_dataframe(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)


def create_dirty_documents(spark, text):
    """Create rows of `text` with a null ID, three exact duplicates, and an ID that also has "!" and null as texts."""
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, text),
        (2, text),
        (2, "!"),
        (2, None),
    ]
    df = create_dataframe(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows]
    ).coalesce(2)
    return df.selectExpr(
        "*", *(f"'extra' as `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def get_reference_token_ids(vocabulary, texts, end_id):
    """Encode each full text directly with the tokenizers library and append `end_id`."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]

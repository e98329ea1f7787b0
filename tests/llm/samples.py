"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Common edge cases: texts with no words, unusual whitespace, and non-ASCII case mappings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "X",
    "a\x00b \x00 a\x1cb a\xa0b a\u2028b",
    "İ \u212a É é ß 😀 e\u0301 \u0301",
    "w" * 70_000,
    "same " * 3_000,
]


def random_text(seed, n_words, vocabulary=2_000):
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def replace_random_words(text, seed, n_replacements):
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, texts, id_col="doc_id"):
    """Create a three-partition DataFrame from an id-to-text dict or (id, text) pairs."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    ids = [pair[0] for pair in pairs]
    texts = [pair[1] for pair in pairs]
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def assign_random_ids(texts, seed=0):
    """Key the texts by unique random ids, which may be negative and are unrelated to input order."""
    ids = random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts))
    return dict(zip(ids, texts))


def split(text, fold_case=False):
    """Split text on ASCII whitespace and return the words as bytes."""
    encoded = (text or "").encode()
    return (encoded.lower() if fold_case else encoded).split()


def word_ngrams(words, n):
    """Return all word n-grams as tuples."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

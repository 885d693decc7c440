"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

import random
import re
import string
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lintel.llm.tokens import default_tokenizer_path

VOCABULARY = [f"w{n}" for n in range(3000)]
INSULTS = ["blockhead", "nincompoop", "dunderpate"]
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "\x00 nul\x00byte \x7f",
    "ÉCOLE école 🏡 ΟΔΟΣ no\u00a0break e\u0301 \u0301x\u2028y",
    "it's 1,234.5 <|endoftext|> <b>&amp;</b>",
    "x" * 3000,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(rng, n_words):
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def edited(rng, text, n_edits):
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(VOCABULARY)
    return " ".join(words)


def add_insults(rng, text):
    words = text.split(" ")
    words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


@cache
def very_long_text():
    """Return about 3 MB of text, larger than any slice a task processes."""
    rng = random.Random(99)
    return "\n".join(random_text(rng, 25) for _ in range(20_000))


def documents_frame(spark, rows):
    """Create a DataFrame with three partitions from (doc_id, text) rows."""
    doc_ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df, *names):
    """Add the named columns, each set to the literal ``mine``, to test name collisions."""
    return df.withColumns({name: lit("mine") for name in names})


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text, width):
    words = spaced_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_rows(rows, width):
    """Compute (doc_id, n_shingles, component_id, kept) using all-pairs Jaccard similarity."""
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, grams)
        for doc_id, grams in shingle_sets
        if grams and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
    ]
    roots = reference_components({doc_id for doc_id, _ in shingle_sets} - {None}, edges)
    return [
        (key, len(grams), roots.get(key), roots.get(key) == key)
        for key, grams in shingle_sets
    ]


@cache
def plain_tokenizer(path=None):
    return Tokenizer.from_file(path or default_tokenizer_path())


def token_ids(text, eos_id, path=None):
    return [
        *plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def as_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
